"""Tests for sales export and calendar ingestion. All files are synthetic, and many are intentionally malformed."""

import csv
import io
import random
import re
from collections import Counter
from datetime import date

import pyarrow.parquet as pq
import pytest

from shelfcast.plans import ingest, replays, text_codes
from shelfcast.plans.common_sql import series_ctes
from shelfcast.sources.deliveries import ArchivedExports, FileExports
from shelfcast.sources.sales_exports import read_sales_csv
from shelfcast.state.exports import ExportStore
from shelfcast.storage.outputs import Outputs
from tests.datasets import EXPORT_HEADER, make_export_file, frame, line, write_tables
from tests.support import (
    assert_same_table,
    collect_sorted_rows,
    run_sql,
    override_file_split_size,
)

REORDERED_HEADER = "number,remark,SFS name,shop name,category,business,material name,material ID,calendar"
BAD_IDS = ["5.0E+09", " 5", "+5", "５", "9223372036854775808", '"5\n"']
BAD_NUMBERS = ['"1,200"', "1e3", ".5", "5.", "NaN", " 1"]

FILES = {
    1: f'\n{EXPORT_HEADER}\r\n20180801,-007,"绿茶, 8"" 𠀡\r\n新",NULL,"", a\rb ,,-2.50\r\n\r\n 0 ,,,,,,,',
    2: f"{REORDERED_HEADER}\n3,x,s,p,c,b,n,9223372036854775807,2018/08/03\n1,2\n \n3,x,s,p,c,b,n,1,20180803,more\n",
    3: "\n".join(
        [
            EXPORT_HEADER,
            *(f"20180801,{bad_id},,,,,,1" for bad_id in BAD_IDS),
            *(f"0,1,,,,,,{bad_number}" for bad_number in BAD_NUMBERS),
        ]
    ),
    4: EXPORT_HEADER,
    5: f"calendar,calendar,{EXPORT_HEADER}\nx,y,20180805,1,,,,,,1\n",
    6: "",
    7: "\r\n\n",
    8: EXPORT_HEADER.replace("number", "Number"),
    9: f"{EXPORT_HEADER},business\n",
    10: f'"{EXPORT_HEADER}\n',
}


@pytest.fixture(scope="module")
def files_dir(tmp_path_factory):
    files = [
        {"file_id": file_id, "content": text.encode("gb18030")}
        for file_id, text in FILES.items()
    ]
    files.append({"file_id": 11, "content": EXPORT_HEADER.encode("utf-16")})
    files.append({"file_id": 12, "content": FILES[5].encode("gb18030") + b"\x81"})
    return write_tables(tmp_path_factory.mktemp("files"), sales_files=files)


def read_csv_reference(file_id, content):
    """Yield a file's valid records, using the standard library CSV reader as a reference implementation."""
    try:
        header, *records = filter(
            None, csv.reader(io.StringIO(content.decode("gb18030"), newline=""))
        )
    except ValueError:
        return
    columns = EXPORT_HEADER.split(",")
    columns[0] = columns[0] if columns[0] in header else "calendar"
    if any(header.count(name) != 1 for name in columns):
        return
    for record in records:
        if len(record) == len(header):
            raw_date, material_id, *text_fields, quantity = (
                record[header.index(name)] or None for name in columns
            )
            if re.fullmatch(r"-?[0-9]+", material_id or "0") and re.fullmatch(
                r"-?[0-9]+(\.[0-9]+)?", quantity or "0"
            ):
                if -(2**63) <= int(material_id or 0) < 2**63:
                    yield file_id, raw_date, material_id and int(
                        material_id
                    ), *text_fields, quantity and float(quantity)


def test_columns_are_resolved_by_name_and_text_is_preserved(spark, files_dir, tmp_path):
    lines_df = ingest.load_sales_files(spark, files_dir, tmp_path)
    quarantine_df = ExportStore(spark, tmp_path / "sales_exports").quarantine()

    assert collect_sorted_rows(lines_df) == [
        (1, " 0 ", None, None, None, None, None, None, None),
        (1, "20180801", -7, '绿茶, 8" 𠀡\r\n新', "NULL", None, " a\rb ", None, -2.5),
        (2, "2018/08/03", 2**63 - 1, "n", "b", "c", "p", "s", 3),
        (5, "20180805", 1, None, None, None, None, None, 1),
    ]
    assert Counter(collect_sorted_rows(quarantine_df, "file_id", "reason")) == {
        (2, "bad_shape"): 3,
        (3, "bad_value"): 12,
        (6, "empty"): 1,
        (7, "empty"): 1,
        (8, "missing_column"): 1,
        (9, "repeated_column"): 1,
        (10, "broken_quoting"): 1,
        (11, "undecodable"): 1,
        (12, "undecodable"): 1,
    }
    assert (2, "1,2") in collect_sorted_rows(quarantine_df, "file_id", "raw_record")


def test_arbitrary_text_round_trips_through_large_csv(spark, tmp_path):
    rng = random.Random(1)
    characters = [*'aaaaaaaaaaaa绿 ,"\\\0\n\r', "\r\n"]
    texts = [
        ["".join(rng.choices(characters, k=rng.choice([1, 60]))) for _ in range(5)]
        for _ in range(8_000)
    ]
    with open(tmp_path / "long.csv", "w", encoding="gb18030", newline="") as file:
        csv.writer(file).writerows(
            [
                EXPORT_HEADER.split(","),
                *(["0", n, *row, 1] for n, row in enumerate(texts)),
            ]
        )

    lines_df = read_sales_csv(spark, tmp_path / "long.csv").drop("file_id")
    assert collect_sorted_rows(lines_df) == [
        ("0", n, *row, 1) for n, row in enumerate(texts)
    ]


def test_audit_counts_each_record_once(spark, files_dir):
    assert collect_sorted_rows(ingest.sales_file_audit(spark, files_dir)) == [
        (1, True, 2, 0, 0, 1, date(2018, 8, 1), date(2018, 8, 1)),
        (2, True, 1, 3, 0, 0, date(2018, 8, 3), date(2018, 8, 3)),
        (3, True, 0, 0, 12, 0, None, None),
        (4, True, 0, 0, 0, 0, None, None),
        (5, True, 1, 0, 0, 0, date(2018, 8, 5), date(2018, 8, 5)),
        *((file_id, False, 0, 0, 0, 0, None, None) for file_id in range(6, 13)),
    ]


def test_batch_and_streaming_ingestion_match_reference_reader(
    spark, sample_dir, tmp_path
):
    files = pq.read_table(
        f"{sample_dir}/sales_files.parquet", columns=["file_id", "content"]
    ).to_pylist()
    lines_df = ingest.load_sales_files(spark, sample_dir, tmp_path)
    assert Counter(collect_sorted_rows(lines_df)) == Counter(
        record for file in files for record in read_csv_reference(**file)
    )

    pq.write_table(lines_df.toArrow(), tmp_path / "lines.parquet")
    totals_sql = f"""
        WITH {series_ctes(f"'{tmp_path}/lines.parquet'")}
        SELECT material_id, calendar_date, sum(quantity) AS sales, count(*) AS n_lines,
               count(DISTINCT file_id) AS n_files
        FROM kept GROUP BY ALL"""
    assert_same_table(
        replays.stream_sales_files(spark, sample_dir, tmp_path),
        run_sql(totals_sql, sample_dir),
    )

    batch_store, stream_store = (
        ExportStore(spark, tmp_path / subdir / "sales_exports")
        for subdir in ("", "streams/exports")
    )
    assert (
        stream_store.files().count() == len(files)
        and len(list(stream_store.loads_after(-1))) == 3
    )
    assert_same_table(
        stream_store.quarantine().drop("source"),
        batch_store.quarantine().drop("source"),
    )


def test_files_are_deduplicated_by_id_not_content(spark, tmp_path):
    store = ExportStore(spark, tmp_path)
    lines = [line(0, 1, 2.0)]
    for file_ids in ([1], [1], [1, 2]):
        store.load(
            ArchivedExports(
                frame(
                    spark,
                    [make_export_file(file_id, lines) for file_id in file_ids],
                    "sales_files",
                )
            )
        )
    assert collect_sorted_rows(store.lines(), "file_id") == [(1,), (2,)]


def test_each_file_in_directory_is_parsed_independently(spark, tmp_path):
    (tmp_path / "17.csv").write_bytes(FILES[5].encode("gb18030"))
    (tmp_path / "daily 0803.csv").write_bytes(FILES[2].encode("gb18030"))
    lines = collect_sorted_rows(read_sales_csv(spark, tmp_path), "quantity", "file_id")
    assert [quantity for quantity, _ in lines] == [1, 3] and lines[0][1] == 17 != lines[
        1
    ][1]


def test_large_export_is_split_across_tasks(spark, tmp_path):
    records = [f'{n}.5,x,s,p,c,b,"绿茶, 8"" 𠀡",{n},20180803' for n in range(2_000)]
    malformed_records = [
        "1,2",
        "x,x,s,p,c,b,n,1,20180803,more",
        "1e3,x,s,p,c,b,n,1,20180803",
        "",
    ]
    csv_path = tmp_path / "large.csv"
    csv_path.write_bytes(
        "\r\n".join([REORDERED_HEADER, *records, *malformed_records]).encode("gb18030")
    )
    store = ExportStore(spark, tmp_path / "state")
    with override_file_split_size(spark, 20_000):
        store.load(FileExports.at(spark, csv_path, block_bytes=10_000))

    assert collect_sorted_rows(store.quarantine(), "reason") == [
        ("bad_shape",),
        ("bad_shape",),
        ("bad_value",),
    ]
    assert store.lines().count() == len(records)
    assert_same_table(store.lines(), read_sales_csv(spark, csv_path))


def test_exports_support_string_material_codes(spark, tmp_path):
    lines = [
        line(offset, code, 1.0)
        for code in ("7", "0007", "KV-7")
        for offset in (-130, 0)
    ]
    (tmp_path / "outlet.csv").write_bytes(make_export_file(1, lines)["content"])
    result_df = text_codes.text_code_frames(spark, "", sales_folder=tmp_path)
    assert set(collect_sorted_rows(result_df, "material_code", "material_index")) == {
        ("0007", 0),
        ("7", 1),
        ("KV-7", 2),
    }


def test_calendar_schema_is_inferred_from_file(spark, tmp_path):
    csv_path = tmp_path / "company calendar.csv"
    text = 'week,calendar_date,label,open\n31,20180801," 灯河节, ""一""\n二",true\n,20180802,,\n9,20180231,x,false\n'
    csv_path.write_bytes(text.encode("gb18030"))
    calendar_df = ingest.load_calendar(spark, csv_path, tmp_path / "out")

    assert calendar_df.dtypes == [
        ("week", "int"),
        ("calendar_date", "date"),
        ("label", "string"),
        ("open", "boolean"),
    ]
    assert collect_sorted_rows(calendar_df) == [
        (31, date(2018, 8, 1), ' 灯河节, "一"\n二', True),
        (None, date(2018, 8, 2), None, None),
    ]
    assert collect_sorted_rows(
        Outputs(spark, tmp_path / "out").read("calendar_quarantine")
    ) == [(9, "20180231", "x", False)]
    assert spark.conf.get("spark.sql.legacy.javaCharsets") == "false"
