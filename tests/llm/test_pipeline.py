"""End-to-end tests for the corpus pipeline."""

import pytest
from pyspark.sql.functions import col, length

import corpus_pipeline
from corpus_pipeline import STAGES, run
from shelfcast.llm.__main__ import main
from shelfcast.session import create_summary_df
from shelfcast.sources.tables import read_table
from shelfcast.storage.outputs import Outputs
from tests.llm.corpora import collect_by_id, documents, prose, replace_words
from tests.support import Stopped, collect_sorted_rows, stop_before_commit

SHARED = prose("shared passage", 60)
ITEM = prose("benchmark item", 15)
CLEAN_TEXTS = [prose(n, 100) for n in range(200)]
# The toxic terms are synthetic.
TOXIC_TEXTS = [f"{prose(n, 100)} grolk snerg" for n in range(200, 230)]
INJECTED_TEXTS = [
    CLEAN_TEXTS[0],
    prose("original", 3000),
    replace_words(prose("original", 3000), 2999),
    f"{prose('left', 40)}<{SHARED}",
    f"{prose('right', 40)}>{SHARED}",
    f"{prose('leak', 40)} {ITEM}",
]


@pytest.fixture(scope="module")
def corpus_dir(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("corpus")
    tables = {
        "documents": documents(
            spark, CLEAN_TEXTS + TOXIC_TEXTS + INJECTED_TEXTS
        ).withColumn("n_chars", length("text").cast("long")),
        "labels": create_summary_df(
            spark, [(n, int(n >= 200)) for n in range(225)], "doc_id long, toxic int"
        ),
        "benchmark": create_summary_df(spark, [(1, ITEM)], "item_id long, text string"),
    }
    for name, df in tables.items():
        df.write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


@pytest.fixture
def stages_run(monkeypatch):
    """Replace the pipeline stages with three fast stubs and record their calls. The n-th call drops document n."""
    calls = []

    def make_stub_stage(name):
        def apply(spark, docs, sf_dir):
            calls.append(name)
            return docs.where(col("doc_id") != len(calls))

        return name, apply

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [make_stub_stage(name) for name in ("first", "second", "third")],
    )
    return calls


def test_each_stage_removes_only_its_target_content(spark, corpus_dir, tmp_path):
    packed_df = run(spark, corpus_dir, str(tmp_path))
    outputs = Outputs(spark, tmp_path)
    docs = read_table(spark, corpus_dir, "documents")
    rows_by_id, removed_ids = collect_by_id(docs), []
    for name, _ in STAGES[:-1]:
        assert outputs.read(name).dtypes == docs.dtypes
        output_by_id = collect_by_id(outputs.read(name))
        rows_by_id, removed_ids = output_by_id, [
            *removed_ids,
            sorted(rows_by_id.keys() - output_by_id.keys()),
        ]
    assert removed_ids == [list(range(200, 230)), [230, 232], [], [235]]
    assert [rows_by_id[n].text for n in range(200)] == CLEAN_TEXTS
    assert [rows_by_id[n].text for n in (233, 234)] == [
        f"{prose('left', 40)}<",
        f"{prose('right', 40)}>",
    ]
    assert all(row.n_chars == len(row.text) for row in rows_by_id.values())
    assert {row.doc_id for row in packed_df.collect()} == rows_by_id.keys()


@pytest.mark.parametrize("apply", [apply for _, apply in STAGES[:-1]])
def test_stage_preserves_extra_columns_and_handles_empty_input(
    spark, corpus_dir, odd_docs, no_docs, apply
):
    result_df = apply(spark, odd_docs, corpus_dir)
    assert result_df.dtypes == odd_docs.dtypes
    rows = collect_sorted_rows(result_df)
    assert {value for row in rows for value in row[2:]} == {"mine"}
    assert {(1, None), (5, "one"), (6, prose("long", 60_000))} <= {
        row[:2] for row in rows
    }
    assert apply(spark, no_docs, corpus_dir).count() == 0


def test_packing_handles_edge_case_rows_and_pipeline_handles_empty_input(
    spark, corpus_dir, odd_docs, no_docs, tmp_path
):
    first_pieces_df = corpus_pipeline.pack_sequences(spark, odd_docs, corpus_dir).where(
        col("piece") == 0
    )
    assert collect_sorted_rows(first_pieces_df, "doc_id") == collect_sorted_rows(
        odd_docs, "doc_id"
    )

    no_docs.write.parquet(f"{tmp_path}/documents.parquet")
    for name in ("labels", "benchmark"):
        read_table(spark, corpus_dir, name).write.parquet(f"{tmp_path}/{name}.parquet")
    packed_df = run(spark, str(tmp_path))
    assert packed_df.dtypes == first_pieces_df.dtypes and packed_df.count() == 0


def test_cli_writes_job_result(spark, corpus_dir, tmp_path):
    main(["benchmark_overlaps", "--data-dir", corpus_dir, "--out-dir", str(tmp_path)])
    result_df = Outputs(spark, tmp_path).read("results/benchmark_overlaps")
    assert collect_sorted_rows(result_df.where("contaminated"), "doc_id", "n_hit") == [
        (235, 15)
    ]


def test_interrupted_run_resumes_without_reusing_stale_outputs(
    spark, corpus_dir, tmp_path, stages_run
):
    run(spark, corpus_dir, str(tmp_path))
    with pytest.raises(Stopped), stop_before_commit("second"):
        run(spark, corpus_dir, str(tmp_path))
    resumed_df = run(spark, corpus_dir, str(tmp_path), resume=True)
    assert stages_run[3:] == ["first", "second", "second", "third"]
    assert set(range(10)) - collect_by_id(resumed_df).keys() == {4, 6, 7}


def test_resumes_only_when_interrupted_and_resume_is_requested(
    spark, corpus_dir, tmp_path, stages_run, capsys
):
    with pytest.raises(Stopped), stop_before_commit("third"):
        run(spark, corpus_dir, str(tmp_path), resume=True)
    run(spark, corpus_dir, str(tmp_path))
    corpus_pipeline.main(
        ["--data-dir", corpus_dir, "--out-dir", str(tmp_path), "--resume"]
    )
    assert stages_run == ["first", "second", "third"] * 3
    assert capsys.readouterr().out.splitlines() == [
        "first: 235 rows",
        "second: 234 rows",
        "third: 233 rows",
    ]
