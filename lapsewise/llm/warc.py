"""Write web pages to a sharded WARC archive, and read it back.

Output is byte-for-byte deterministic, regardless of cluster or partitioning. Each file is written
to a temporary path and then renamed using its content hash, so retried and speculative tasks are
idempotent. The archive consists of the files listed in its manifest, which is published last.

Tasks open the files with ``pyarrow.fs``, so the folder must be on a shared mount, HDFS or an object
store that it supports.
"""

from bisect import bisect_right
from collections import Counter
from collections.abc import Iterable, Iterator
from datetime import datetime, timezone
from hashlib import sha256
from itertools import chain, groupby
from operator import itemgetter
from uuid import uuid4

import pyarrow as pa
from pyarrow.fs import FileSystem, FileType
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count,
    lit,
    octet_length,
    pmod,
    sha2,
    struct,
    substring,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lapsewise.errors import InputError
from lapsewise.llm.arrays import MB, bounded_batches
from lapsewise.llm.tables import text_or_empty, materialize_with_metrics
from lapsewise.llm.warc_records import Capture, decode_records, encode_record
from lapsewise.operators.columns import require_columns
from lapsewise.operators.joins import lookup
from lapsewise.session import shuffle_partitions
from lapsewise.sources.parquet import ParquetFolder, write_table
from lapsewise.sources.paths import STAGING_FOLDER, PathLike, SharedPath
from lapsewise.sources.scratch import scratch_scope

MANIFEST = "manifest"
MAX_SHARDS = 65_536
SAMPLES_PER_SHARD = 16
SORT_KEY_CHARS = 200
EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)

_HEADER_BYTES = 500
_MANIFEST_SCHEMA = "file string, shard int, n_records long, n_bytes long, sha256 string"
_RECORD_SCHEMA = (
    "page_id long, url string, record_id string, record_type string, refers_to long, "
    "payload_bytes long, payload_digest string, payload binary, file string"
)


def _default_shards(n_bytes: int) -> int:
    """Choose a shard count that parallelizes small inputs and targets 2 GB shards for large ones."""
    return min(max(1, min(n_bytes // (2 * MB), 64), n_bytes // (2048 * MB)), MAX_SHARDS)


def _shard_bounds(
    page_metadata: DataFrame, n_bytes: int, shards: int
) -> list[tuple[str, int]]:
    """Return boundary keys that range-partition the records into shards of similar size.

    Spark's range partitioning draws a different sample on every run. To stay deterministic, pages
    are sampled by a hash of their key, with probability proportional to their size.
    """
    bytes_per_sample = max(n_bytes // (shards * SAMPLES_PER_SHARD), 1)
    sample_hash = pmod(xxhash64("sort_key", "page_id"), lit(bytes_per_sample))
    sample = page_metadata.where(sample_hash < col("payload_bytes") + _HEADER_BYTES)
    keys = sorted(map(tuple, sample.select("sort_key", "page_id").distinct().collect()))
    return (
        [keys[len(keys) * shard // shards] for shard in range(1, shards)]
        if keys
        else []
    )


def _revisit_references(page_metadata: DataFrame) -> DataFrame:
    """Return a reference to the ``original`` for each page that duplicates another's payload."""
    originals = (
        page_metadata.groupBy("digest")
        .agg(
            F.min(struct("page_id", "url", "digest")).alias("original"),
            count("*").alias("n"),
        )
        .where(col("n") > 1)
    )
    return (
        lookup(page_metadata, originals, "digest", "inner")
        .where(struct("page_id", "url", "digest") != col("original"))
        .select("sort_key", "page_id", "url", lit(b"").alias("payload"), "original")
    )


def _encode_records(
    rows: Iterable[dict], date: str, min_revisit_bytes: int
) -> Iterator[bytes]:
    """Encode sorted pages. A page's revisit reference, if any, must immediately precede it."""
    for (page_id, url), page_rows in groupby(rows, itemgetter("page_id", "url")):
        originals, digest_counts = {}, Counter()
        for row in page_rows:
            if row["original"]:
                originals[row["original"]["digest"]] = Capture(**row["original"])
                continue
            digest = sha256(row["payload"]).hexdigest()
            capture = Capture(page_id, url, digest, digest_counts[digest])
            yield encode_record(capture, row["payload"], date, originals.get(digest))
            digest_counts[digest] += 1
            if len(row["payload"]) >= min_revisit_bytes:
                originals.setdefault(digest, capture)


def _write_files(
    uri: str, shard: int, records: Iterator[bytes], max_bytes: int
) -> Iterator[dict]:
    """Write a shard, rolling over to a new file when the next record would exceed ``max_bytes``."""
    fs, folder = FileSystem.from_uri(uri)
    record, file_index = next(records, None), 0
    while record is not None:
        staging_path = f"{folder}/{STAGING_FOLDER}/{uuid4().hex}.open"
        digest, n_records, n_bytes = sha256(), 0, 0
        with fs.open_output_stream(
            staging_path, compression=None, buffer_size=MB
        ) as stream:
            while record is not None and (
                not n_records or n_bytes + len(record) <= max_bytes
            ):
                stream.write(record)
                digest.update(record)
                n_records, n_bytes = n_records + 1, n_bytes + len(record)
                record = next(records, None)
        name = f"{shard:05}-{file_index:05}-{digest.hexdigest()[:16]}.warc.gz"
        if fs.get_file_info(f"{folder}/{name}").type == FileType.NotFound:
            fs.move(staging_path, f"{folder}/{name}")
        else:
            fs.delete_file(staging_path)
        yield {
            "file": name,
            "shard": shard,
            "n_records": n_records,
            "n_bytes": n_bytes,
            "sha256": digest.hexdigest(),
        }
        file_index += 1


def write_archive(
    pages: DataFrame,
    folder: PathLike,
    file_bytes: int = 1024 * MB,
    shards: int | None = None,
    min_revisit_bytes: int = 100,
    captured_at: datetime = EPOCH,
) -> DataFrame:
    """Write one record per row of ``page_id``, ``url`` and ``html``, and return the manifest.

    Records are range-partitioned and sorted by URL (its first ``SORT_KEY_CHARS`` characters) and
    id, so a large host spans many shards. No file exceeds ``file_bytes`` unless a single record
    does. Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the smallest
    id is written as a response, and the others, including duplicate rows, as revisits of it.
    Payloads are shuffled once.

    Null HTML is treated as empty, a null or empty URL becomes ``urn:page:<id>``, and rows with a
    null id are dropped. Rewriting a folder replaces its manifest but keeps existing archive files.
    """
    require_columns(pages, ["page_id", "url", "html"], "The table of pages")
    if shards is not None and not 1 <= shards <= MAX_SHARDS:
        raise InputError(f"shards must be between 1 and {MAX_SHARDS}")
    spark = pages.sparkSession
    folder = SharedPath(spark, folder)
    (folder / STAGING_FOLDER).make_folder()
    uri = folder.uri
    date = f"{captured_at.astimezone(timezone.utc):%Y-%m-%dT%H:%M:%SZ}"
    manifest_schema = to_arrow_schema(StructType.fromDDL(_MANIFEST_SCHEMA))
    pages = pages.where(col("page_id").isNotNull()).select(
        substring(text_or_empty("url"), 1, SORT_KEY_CHARS).alias("sort_key"),
        col("page_id").cast("long"),
        text_or_empty("url").alias("url"),
        text_or_empty("html").cast("binary").alias("payload"),
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        small_batches = bounded_batches(batches, 4 * MB, "payload")
        rows = chain.from_iterable(batch.to_pylist() for batch in small_batches)
        for shard, shard_rows in groupby(rows, itemgetter("shard")):
            records = _encode_records(shard_rows, date, min_revisit_bytes)
            manifest_entries = list(_write_files(uri, shard, records, file_bytes))
            yield pa.RecordBatch.from_pylist(manifest_entries, manifest_schema)

    with scratch_scope(spark):
        metadata_columns = {
            "payload_bytes": octet_length("payload"),
            "digest": sha2("payload", 256),
        }
        page_metadata, n_bytes = materialize_with_metrics(
            pages.withColumns(metadata_columns).drop("payload"),
            F.sum(col("payload_bytes") + _HEADER_BYTES),
        )
        bounds = _shard_bounds(
            page_metadata, n_bytes, shards or _default_shards(n_bytes)
        )

        @arrow_udf("int")
        def assign_shard(sort_keys: pa.Array, page_ids: pa.Array) -> pa.Array:
            keys = zip(sort_keys.to_pylist(), page_ids.to_pylist(), strict=True)
            return pa.array([bisect_right(bounds, key) for key in keys], pa.int32())

        revisit_refs = _revisit_references(
            page_metadata.where(col("payload_bytes") >= min_revisit_bytes)
        )
        manifest = (
            pages.unionByName(revisit_refs, allowMissingColumns=True)
            .withColumn("shard", assign_shard("sort_key", "page_id"))
            .repartition(max(len(bounds) + 1, shuffle_partitions(spark)), "shard")
            .sortWithinPartitions(
                "shard",
                "sort_key",
                "page_id",
                "url",
                col("original").isNull(),
                "payload",
            )
            .drop("sort_key")
            .mapInArrow(write_partition, _MANIFEST_SCHEMA)
        )
        return write_table(manifest, folder, MANIFEST)


def _read_file(uri: str, entry: dict) -> Iterator[dict]:
    fs, folder = FileSystem.from_uri(uri)
    n_records = 0
    with fs.open_input_stream(f"{folder}/{entry['file']}", compression=None) as stream:
        for record in decode_records(stream):
            n_records += 1
            yield record | {"file": entry["file"]}
    if n_records != entry["n_records"]:
        raise ValueError(
            f"{entry['file']} has {n_records} of {entry['n_records']} records"
        )


def read_archive(
    spark: SparkSession, folder: PathLike, with_payloads: bool = True
) -> DataFrame:
    """Read the files in an archive's manifest, validating record digests and counts.

    Returns ``page_id``, ``url``, ``record_id``, ``record_type``, ``refers_to`` (the original page
    id for a revisit), ``payload_bytes`` and ``payload_digest`` of the full payload, ``payload``
    (null for revisits, or if ``with_payloads`` is false) and ``file``.
    """
    uri = SharedPath(spark, folder).uri
    schema = to_arrow_schema(StructType.fromDDL(_RECORD_SCHEMA))

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records, n_bytes = [], 0
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            for record in _read_file(uri, entry):
                records.append(record if with_payloads else record | {"payload": None})
                n_bytes += record["payload_bytes"] + _HEADER_BYTES
                if n_bytes >= 8 * MB:
                    yield pa.RecordBatch.from_pylist(records, schema)
                    records, n_bytes = [], 0
        yield pa.RecordBatch.from_pylist(records, schema)

    manifest = ParquetFolder(spark, folder)[MANIFEST]
    return manifest.repartition(shuffle_partitions(spark), "file").mapInArrow(
        read_partition, _RECORD_SCHEMA
    )
