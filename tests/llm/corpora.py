"""Small corpora for the tests. All text is synthetic."""

import random

import pyarrow.parquet as pq

from shelfcast.session import create_summary_df

DOCUMENT_SCHEMA = "doc_id long, text string"
SYLLABLES = "ba ko mi tu re sa lo ni ve da pu zé".split()

# Names that collide with the operators' output and intermediate columns.
COLLIDING_COLUMNS = "row data id_key text_key spans score found node words copy count toxic turn kept a.b".split()


def prose(seed, n_words, syllables=SYLLABLES):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def replace_words(text, *positions, prefix="changed"):
    words = text.split(" ")
    for pos in positions:
        words[pos] = f"{prefix}{pos}"
    return " ".join(words)


def documents(spark, texts):
    return create_summary_df(spark, enumerate(texts), DOCUMENT_SCHEMA)


def make_edge_case_rows():
    """Return rows covering null, empty, blank and very long texts, duplicate rows, and duplicate and null IDs."""
    shared_text = prose("shared", 80)
    return [
        (1, None),
        (2, ""),
        (3, " \n\t "),
        (4, "?! … 123"),
        (5, "one"),
        (6, prose("long", 60_000)),
        (7, shared_text),
        (7, shared_text),
        (7, prose("same id", 70)),
        (None, prose("no id", 70)),
        (None, None),
        (-8, f"{prose('before', 30)} {shared_text}"),
        (9, "日本語のテキスト 🙂 \0 " * 40),
        (10, "a" * 5000),
    ]


def read_table_rows(data_dir, table_name):
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def collect_by_id(df, key="doc_id"):
    rows = df.collect()
    assert len({row[key] for row in rows}) == len(rows)
    return {row[key]: row for row in rows}


def sort_rows(rows):
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])
