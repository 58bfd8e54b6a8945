"""Tests for loading many small sales export files."""

from unittest.mock import patch

from shelfcast.sources.deliveries import FileExports
from shelfcast.sources.sales_exports import (
    ENCODING,
    HEADER_NAMES,
    filter_valid_lines,
    parse_exports,
)
from tests.support import collect_sorted_rows


def test_small_files_are_combined_into_few_arrow_batches_without_losing_rows(
    spark, tmp_path
):
    # The sales data is synthetic.
    for file_index in range(40):
        records = (
            f"20240101,{material},tea,food,drinks,North,a,{file_index}"
            for material in range(300)
        )
        (tmp_path / f"{file_index}.csv").write_text(
            "\n".join([",".join(HEADER_NAMES), *records])
        )
    parts_df = FileExports.at(spark, str(tmp_path)).parts(ENCODING)
    with patch.object(
        parts_df, "mapInArrow", wraps=parts_df.mapInArrow
    ) as map_in_arrow_spy:
        lines_df = filter_valid_lines(parse_exports(parts_df))
    split_parts, _ = map_in_arrow_spy.call_args.args

    assert [len(batch) for batch in split_parts(parts_df.toArrow().to_batches())] == [
        34 * 301,
        6 * 301,
    ]
    assert collect_sorted_rows(lines_df, "quantity", "material_id") == [
        (n, material) for n in range(40) for material in range(300)
    ]
    assert lines_df.select("file_id", "quantity").distinct().count() == 40
