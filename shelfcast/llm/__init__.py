"""Text corpus preprocessing for language model training: filtering, deduplication, statistics and packing.

Operators take a DataFrame with ``doc_id`` and ``text`` columns. Reporting operators (``find_*``, ``score_*``, etc.)
return ``doc_id`` and their result columns, one row per input row. Filtering operators (``drop_*``, ``remove_*``)
preserve the input columns. Extra input columns are therefore never overwritten, regardless of their names. Empty
input produces an empty result with the usual schema.
"""
