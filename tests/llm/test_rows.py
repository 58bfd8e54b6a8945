"""Tests for materialising the intermediate results of corpus operators."""

from pathlib import Path
from urllib.parse import urlparse

from shelfcast.llm.rows import materialise, materialise_result
from tests.support import collect_sorted_rows


def test_materialise_result_deletes_only_its_own_intermediate_files(spark):
    existing_df = materialise(spark.range(4))
    intermediate_files = []

    def compute():
        intermediate_df = materialise(existing_df.where("id > 0"))
        intermediate_files.extend(
            Path(urlparse(uri).path) for uri in intermediate_df.inputFiles()
        )
        assert intermediate_files and all(file.exists() for file in intermediate_files)
        return intermediate_df.where("id < 3")

    assert collect_sorted_rows(materialise_result(spark, compute)) == [(1,), (2,)]
    assert not any(file.exists() for file in intermediate_files)
    assert existing_df.count() == 4
