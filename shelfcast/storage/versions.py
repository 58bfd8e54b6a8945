"""Tables written as numbered versions, so that an interrupted write never corrupts existing data."""

from __future__ import annotations

import json
import math
import re
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import takewhile
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from shelfcast.errors import MissingTableError
from shelfcast.storage.files import Folder, generate_unique_name

COMMIT_MARKER = "_COMMITTED"
_VERSION_NAME_PATTERN = re.compile(
    r"v(?P<number>\d+)-(?P<kind>snapshot|changes)-[0-9a-f]+"
)


@dataclass(frozen=True)
class Version:
    """One committed write. A snapshot holds the whole table; other versions are incremental."""

    number: int
    is_snapshot: bool
    name: str

    @classmethod
    def new(cls, number: int, snapshot: bool) -> Version:
        """Create a uniquely named version for an upcoming write."""
        return cls(
            number,
            snapshot,
            generate_unique_name(
                f"v{number:010d}-{'snapshot' if snapshot else 'changes'}"
            ),
        )


class VersionedTable:
    """A table in which every write goes to a new subfolder and becomes visible only once its commit marker exists.

    Nothing is overwritten or deleted: readers see a consistent table during a rerun, and uncommitted files from
    an interrupted write are ignored. Concurrent writers are not supported.
    """

    def __init__(
        self, spark: SparkSession, path: str, options: Mapping[str, str] | None = None
    ) -> None:
        self.spark = spark
        self.folder = Folder(spark, path)
        self._options = dict(options or {})

    def last_number(self) -> int:
        """Return the latest committed version number, or -1 if there is none."""
        return next((version.number for version in self._newest_first()), -1)

    def newest(self) -> Version | None:
        """Return the latest committed version, or ``None`` if there is none."""
        return next(self._newest_first(), None)

    def live_versions(self, before: float = math.inf) -> list[Version]:
        """Among versions numbered below ``before``, return the latest snapshot and those after it, oldest first."""
        live = []
        for version in (v for v in self._newest_first() if v.number < before):
            live.append(version)
            if version.is_snapshot:
                break
        return live[::-1]

    def versions_after(self, number: int) -> list[Version]:
        """Return the committed versions after ``number``, oldest first."""
        return list(
            takewhile(lambda version: version.number > number, self._newest_first())
        )[::-1]

    def commit(
        self,
        df: DataFrame,
        *,
        snapshot: bool,
        number: int | None = None,
        partition_by: Sequence[str] = (),
    ) -> Version:
        """Write and commit ``df`` as version ``number``, by default the next one."""
        version = Version.new(
            self.last_number() + 1 if number is None else number, snapshot
        )
        df.write.options(**self._options).partitionBy(*partition_by).parquet(
            self.folder.child(version.name)
        )
        self.mark(version, df.schema.jsonValue())
        return version

    def mark(self, version: Version, metadata: Mapping[str, Any]) -> None:
        """Write a version's commit marker, with the metadata needed to read that version."""
        self.folder.write_text(f"{version.name}/{COMMIT_MARKER}", json.dumps(metadata))

    def marker(self, version: Version) -> dict[str, Any]:
        """Return the metadata stored in a version's commit marker."""
        return json.loads(self.folder.read_text(f"{version.name}/{COMMIT_MARKER}"))

    def read(self, versions: Sequence[Version] | None = None) -> DataFrame:
        """Read the given versions, by default the live ones, using the schema stored with the last of them."""
        versions = self.live_versions() if versions is None else versions
        if not versions:
            raise MissingTableError(f"nothing has been written to {self.folder.path}")
        return self.scan(
            [version.name for version in versions],
            StructType.fromJson(self.marker(versions[-1])),
        )

    def scan(self, subfolders: Sequence[str], schema: StructType | str) -> DataFrame:
        """Read the given subfolders, or return an empty DataFrame if there are none."""
        return self.spark.read.load(
            [self.folder.child(name) for name in subfolders], "parquet", schema
        )

    def _newest_first(self) -> Iterator[Version]:
        for name in reversed(self.folder.names()):
            match = _VERSION_NAME_PATTERN.fullmatch(name)
            if match and self.folder.has(f"{name}/{COMMIT_MARKER}"):
                yield Version(int(match["number"]), match["kind"] == "snapshot", name)
