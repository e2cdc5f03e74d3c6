"""Versioned Parquet tables that remain readable during batch updates.

Each batch writes a new folder, then a small commit log entry listing the folders in the new
version. Nothing is modified in place, so a crash before the commit leaves the previous version
current. Only one writer at a time is supported. Cleanup of old versions is left to the table
owner's retention policy.
"""

from collections.abc import Callable
from urllib.parse import quote
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from lapsewise.errors import InputError
from lapsewise.sources.literals import literal_table
from lapsewise.sources.paths import PathLike, SharedPath

_VERSION_DIGITS = 10


class CommitLog:
    """A folder of JSON commit entries, one per batch, with versions numbered from 1."""

    def __init__(self, folder: SharedPath):
        self._folder = folder

    def entry(self, version: int | None = None) -> dict | None:
        """Return the entry for ``version`` (the latest by default), or None if there is none."""
        name = self._folder.last_name(
            "*.json" if version is None else f"{version:0{_VERSION_DIGITS}}-*"
        )
        return (self._folder / name).read_json() if name else None

    def entries(self) -> list[dict]:
        """Return all entries, oldest first."""
        return [
            (self._folder / name).read_json() for name in self._folder.names("*.json")
        ]

    def has(self, batch_id: str) -> bool:
        """Return whether the batch has been committed."""
        return (
            self._folder.count(
                f"{'?' * _VERSION_DIGITS}-{quote(batch_id, safe='')}.json"
            )
            > 0
        )

    def append(self, batch_id: str, content: dict) -> dict:
        """Write the next entry and return it, including its ``version`` and ``batch`` fields."""
        latest_name = self._folder.last_name("*.json")
        version = int(latest_name[:_VERSION_DIGITS]) + 1 if latest_name else 1
        entry = {"version": version, "batch": batch_id, **content}
        (
            self._folder
            / f"{version:0{_VERSION_DIGITS}}-{quote(batch_id, safe='')}.json"
        ).write_json(entry)
        return entry


class VersionedTable:
    """A Parquet table with one version per batch. Writes are idempotent by batch ID.

    ``combine`` reduces rows with the table's schema to one row per key, for example by keeping the
    latest or summing them. It must be associative, since rows are combined incrementally.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: PathLike,
        schema: str,
        combine: Callable[[DataFrame], DataFrame] = lambda df: df,
    ):
        self._spark = spark
        self._folder = SharedPath(spark, folder)
        self._schema = schema
        self._combine = combine
        self.journal = CommitLog(self._folder / "journal")

    def read(self, version: int | None = None) -> DataFrame:
        """Read the table as of ``version`` (numbered from 1), or the latest version by default."""
        entry = self.journal.entry(version)
        if entry is None and version is not None:
            raise InputError(f"{self._folder} has no version {version}")
        parts = entry["parts"] if entry else []
        return self._combine(self._scan(parts)) if len(parts) > 1 else self._scan(parts)

    def merge(self, batch_id: str, df: DataFrame) -> bool:
        """Merge a batch into the table. Return False if it was already merged.

        Size-tiered compaction avoids rewriting the whole table for every batch. Like a carry in a
        binary counter, recent parts are compacted into the new part as long as they contain no
        more batches than it has accumulated. After n batches, each row has been rewritten at most
        log2(n) times, and a read combines O(log n) parts.
        """
        if self.journal.has(batch_id):
            return False
        parts = (self.journal.entry() or {"parts": []})["parts"]
        to_compact, batch_count = [], 1
        while parts and parts[-1]["batches"] <= batch_count:
            to_compact.append(parts.pop())
            batch_count += to_compact[-1]["batches"]
        self._commit(
            batch_id,
            self._combine(self._scan(to_compact).unionByName(df)),
            batch_count,
            parts,
        )
        return True

    def rewrite(
        self, batch_id: str, transform: Callable[[DataFrame], DataFrame]
    ) -> bool:
        """Rewrite the whole table by applying ``transform``, for batches that change every row.

        Return False if the batch was already applied.
        """
        if self.journal.has(batch_id):
            return False
        self._commit(batch_id, transform(self.read()), 1, [])
        return True

    def _scan(self, parts: list[dict]) -> DataFrame:
        if not parts:
            return literal_table(self._spark, [], self._schema)
        paths = [(self._folder / part["folder"]).literal for part in parts]
        return self._spark.read.schema(self._schema).parquet(*paths)

    def _commit(
        self, batch_id: str, df: DataFrame, batch_count: int, other_parts: list[dict]
    ) -> None:
        part = {"folder": f"parts/{uuid4().hex}", "batches": batch_count}
        df.write.parquet(str(self._folder / part["folder"]))
        self.journal.append(batch_id, {"parts": [*other_parts, part]})
