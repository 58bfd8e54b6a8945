"""Count tokens per document for token budgets and length limits, without materialising the token lists."""

from __future__ import annotations

import json
from dataclasses import dataclass
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import length
from tokenizers import Tokenizer

from shelfcast.llm.array_merging import MergeTable
from shelfcast.llm.batches import Columns, sizes_to_offsets, map_texts, share
from shelfcast.llm.pre_tokens import PreTokenizer, split_into_chunks
from shelfcast.llm.rows import doc_id, text_bytes, valid_text_bytes
from shelfcast.sources.tables import require_columns

_BATCH_BYTES = 8 << 20


def count_tokens(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` and ``n_tokens`` using a byte-level BPE tokenizer in ``tokenizers`` JSON format.

    Counts match the tokenizer's output without truncation, padding or added special tokens. A special token that
    appears in the text counts as one token. Invalid UTF-8 bytes are tokenized as the replacement character.

    Null and empty texts have 0 bytes and 0 tokens. Each text is counted in full by one task, regardless of length.
    Rows are processed independently without a shuffle, so duplicate rows and null ids need no special handling, and
    empty input gives empty output. Only ``doc_id`` and ``text`` are read.
    """
    require_columns(docs, ["doc_id", "text"])
    counter = share(docs.sparkSession, TokenCounter.from_file(tokenizer_path))
    texts = docs.select(
        doc_id(),
        length(text_bytes()).alias("n_bytes"),
        valid_text_bytes().alias("data"),
    )
    return map_texts(
        texts,
        partial(_count, counter),
        "doc_id long, n_bytes long, n_tokens long",
        _BATCH_BYTES,
    )


@dataclass(frozen=True)
class TokenCounter:
    """Counts tokens with a pre-tokenizer and a BPE merge table. Its size depends on the vocabulary, not the corpus."""

    pre_tokenizer: PreTokenizer
    merges: MergeTable

    @classmethod
    def from_file(cls, path: str) -> TokenCounter:
        """Load a tokenizer file. Raises ``ValueError`` if its token counts cannot be reproduced."""
        tokenizer_json = Path(path).read_text(encoding="utf-8")
        merges = MergeTable.from_model(json.loads(tokenizer_json)["model"])
        return cls(PreTokenizer(Tokenizer.from_str(tokenizer_json)), merges)

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the number of tokens in each text. Texts must be valid UTF-8."""
        chunks = split_into_chunks(texts)
        pre_tokens = self.pre_tokenizer.split(chunks.distinct)
        tokens_per_chunk = pre_tokens.n_special.copy()
        np.add.at(
            tokens_per_chunk,
            pre_tokens.owners,
            self.merges.count_symbols(pre_tokens.values),
        )
        return np.diff(sizes_to_offsets(tokens_per_chunk[chunks.places])[chunks.bounds])


def _count(counter: Broadcast[TokenCounter], batch: pa.RecordBatch) -> Columns:
    return {
        "doc_id": batch["doc_id"],
        "n_bytes": batch["n_bytes"],
        "n_tokens": counter.value.count(batch["data"]),
    }
