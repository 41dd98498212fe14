"""Write web pages as sharded WARC archives that are byte-identical for any input partitioning.

Records are range-partitioned into shards and sorted by page ID. Each shard rolls over to a new file
based on compressed size. A file gets its final name only when complete, and an archive is valid
only after Spark commits its manifest, which lists each file's size, record count and SHA-256.

Payloads are shuffled once. Revisit targets are resolved from digests and passed to the writer as
small marker rows, each sorted immediately before its page.
"""

import hashlib
import io
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import count, groupby

import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from starloom.llm.files import (
    DigestingReader,
    committed_file,
    qualify_path,
    resolve_filesystem,
)
from starloom.llm.warc_format import decode_records, encode_record
from starloom.operators.execution import prepare_skewed_join
from starloom.storage import Folder, stage

_MANIFEST_FOLDER = "manifest"
_MANIFEST_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "n_records": pa.int64(),
        "n_bytes": pa.int64(),
        "sha256": pa.string(),
    }
)
_RECORD_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_id": pa.string(),
        "record_type": pa.string(),
        "refers_to": pa.int64(),
        "refers_to_record": pa.string(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
    }
)
_HEADER_BYTES = 500
_SAMPLES_PER_SHARD = 8
_READ_BATCH_BYTES = 2**23


def write_warc(
    pages: DataFrame,
    folder: str,
    file_bytes: int = 10**9,
    shard_bytes: int | None = None,
    min_revisit_bytes: int = 1000,
    date: str = "1970-01-01T00:00:00Z",
    level: int = 6,
    max_shards: int = 100_000,
) -> DataFrame:
    """Write one record per ``(page_id, url, html)`` row to ``folder`` and return the manifest.

    The payload is the UTF-8 encoded HTML. Identical payloads of at least ``min_revisit_bytes`` are
    deduplicated: the page with the highest ID becomes a response and the rest become revisits.
    Files are capped at ``file_bytes`` unless a single record is larger. Each shard is written by
    one task and holds about ``shard_bytes`` uncompressed (default: the session's split size), or
    more if needed to fit in ``max_shards``. All records share the same ``date``. A failed write is
    safe to retry; a folder with a committed manifest raises ``FileExistsError``.

    Null HTML becomes an empty payload, and a null or empty URL becomes ``about:blank``. A row with
    a null ID is always a response and never a revisit target. Duplicate rows each get a unique
    record ID; those tied for the highest page ID are all responses. Other columns are ignored, and
    empty input produces an empty manifest.
    """
    spark = pages.sparkSession
    folder = qualify_path(spark, folder)
    if _is_committed(spark, folder):
        raise FileExistsError(f"{folder} already holds an archive")
    payload = F.coalesce(F.col("html").cast("string"), F.lit("")).cast("binary")
    df = pages.select(
        F.col("page_id").cast("long"),
        F.col("url").cast("string"),
        payload.alias("payload"),
    )
    df = df.withColumn("variant", F.xxhash64(F.isnull("url"), "url", "payload"))
    digests = df.withColumns(
        {"size": F.length("payload"), "digest": F.sha2("payload", 256)}
    )
    digests = stage(digests.drop("payload"))

    shard_bytes = shard_bytes or spark._jconf.filesMaxPartitionBytes()
    bounds = _shard_bounds(digests, shard_bytes, max_shards)
    records = df.unionByName(
        _find_revisits(digests, min_revisit_bytes), allowMissingColumns=True
    )
    sharded = _with_shard(records, bounds).repartitionById(len(bounds) + 1, "shard")
    ordered = sharded.sortWithinPartitions("page_id", "variant", F.isnull("original"))
    writer = _ShardWriter(folder, file_bytes, date, level)
    files = ordered.mapInArrow(writer.write, from_arrow_schema(_MANIFEST_SCHEMA))
    manifest = files.repartition(1).sortWithinPartitions("file")
    manifest.write.json(f"{folder}/{_MANIFEST_FOLDER}", "append")
    return read_manifest(spark, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Return ``(file, n_records, n_bytes, sha256)`` for each file in a committed archive."""
    if not _is_committed(spark, folder):
        raise FileNotFoundError(f"{folder} holds no committed archive")
    entries = spark.read.json(
        f"{folder}/{_MANIFEST_FOLDER}", from_arrow_schema(_MANIFEST_SCHEMA)
    )
    # A run that failed mid-commit may have left duplicate entries.
    return entries.distinct()


def read_warc(spark: SparkSession, folder: str) -> DataFrame:
    """Read the records of all files in the manifest, verifying file and record digests.

    ``payload_bytes`` and ``payload_digest`` (hexadecimal SHA-1) describe the full payload even for
    a revisit, whose ``payload`` is null and whose ``refers_to`` is the page ID of its response.
    """
    manifest = read_manifest(spark, folder)
    files = manifest.repartition(max(manifest.count(), 1))
    return files.mapInArrow(
        partial(_read_files, qualify_path(spark, folder)),
        from_arrow_schema(_RECORD_SCHEMA),
    )


def _is_committed(spark: SparkSession, folder: str) -> bool:
    return Folder(spark, folder).has(f"{_MANIFEST_FOLDER}/_SUCCESS")


def _find_revisits(digests: DataFrame, min_bytes: int) -> DataFrame:
    """Return each revisit's ``page_id`` and ``variant``, and the ``original`` it refers to."""
    eligible = digests.where(F.isnotnull("page_id") & (F.col("size") >= min_bytes))
    originals = eligible.groupBy("digest").agg(
        F.max(F.struct("page_id", "url")).alias("original")
    )
    revisits = eligible.join(prepare_skewed_join(originals), "digest").where(
        "page_id < original.page_id"
    )
    return revisits.select("page_id", "variant", "original")


def _numeric_sort_key() -> Column:
    """Encode the sort key as one number. The fractional part lets a skewed ID span shards."""
    return F.coalesce("page_id", F.lit(-1)) + (F.col("variant") / 2.0**65 + 0.5)


def _shard_bounds(digests: DataFrame, shard_bytes: int, max_shards: int) -> list[float]:
    """Return quantiles of a size-weighted sample. Unlike Spark's, the sampling is hash-based."""
    weight = F.col("size").cast("long") + _HEADER_BYTES
    total_bytes = digests.agg(F.sum(weight)).first()[0] or 0
    interval = max(shard_bytes, total_bytes // max_shards) // _SAMPLES_PER_SHARD + 1
    sampled = digests.where(
        F.pmod(F.xxhash64("page_id", "variant"), F.lit(interval)) < weight
    )
    sort_keys = sorted(
        sampled.select(_numeric_sort_key()).distinct().toArrow()[0].to_pylist()
    )
    return sort_keys[_SAMPLES_PER_SHARD::_SAMPLES_PER_SHARD]


def _with_shard(records: DataFrame, bounds: list[float]) -> DataFrame:
    if not bounds:
        return records.withColumn("shard", F.lit(0))
    splits = [float("-inf"), *bounds, float("inf")]
    bucketizer = Bucketizer(splits=splits, inputCol="position", outputCol="shard")
    bucketed = bucketizer.transform(records.withColumn("position", _numeric_sort_key()))
    return bucketed.withColumn("shard", F.col("shard").cast("int")).drop("position")


@dataclass(frozen=True)
class _ShardWriter:
    folder: str
    file_bytes: int
    date: str
    level: int

    def write(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for i in range(0, len(batch), 64)
            for row in batch[i : i + 64].to_pylist()
        )
        for shard, group in groupby(rows, lambda row: row["shard"]):
            yield pa.RecordBatch.from_pylist(
                list(self._roll(shard, self._encode(group))), _MANIFEST_SCHEMA
            )

    def _encode(self, rows: Iterator[dict]) -> Iterator[bytes]:
        for _, group in groupby(rows, lambda row: (row["page_id"], row["variant"])):
            original, repeat_counter = None, count()
            for row in group:
                if row["original"]:
                    original = row["original"]
                else:
                    yield encode_record(
                        row | {"repeat": next(repeat_counter)},
                        original,
                        self.date,
                        self.level,
                    )

    def _roll(self, shard: int, records: Iterator[bytes]) -> Iterator[dict]:
        """Write records, rolling over by file size, and yield one manifest entry per file."""
        file_counter = count()
        record = next(records, None)
        while record:
            name = f"shard-{shard:06}-{next(file_counter):05}.warc.gz"
            n_records = 0
            n_bytes = 0
            digest = hashlib.sha256()
            with committed_file(self.folder, name) as stream:
                while record and (
                    not n_records or n_bytes + len(record) <= self.file_bytes
                ):
                    stream.write(record)
                    digest.update(record)
                    n_records, n_bytes = n_records + 1, n_bytes + len(record)
                    record = next(records, None)
            yield {
                "file": name,
                "n_records": n_records,
                "n_bytes": n_bytes,
                "sha256": digest.hexdigest(),
            }


def _read_files(
    folder: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for entry in batch.to_pylist():
            pending, pending_bytes = [], 0
            for record in _read_file(folder, entry):
                pending.append(record)
                pending_bytes += record["payload_bytes"] + _HEADER_BYTES
                if pending_bytes >= _READ_BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(pending, _RECORD_SCHEMA)
                    pending, pending_bytes = [], 0
            yield pa.RecordBatch.from_pylist(pending, _RECORD_SCHEMA)


def _read_file(folder: str, entry: dict) -> Iterator[dict]:
    file_system, path = resolve_filesystem(f"{folder}/{entry['file']}")
    reader = DigestingReader(file_system.open_input_stream(path, compression=None))
    n_records = 0
    with reader, io.BufferedReader(
        pa.CompressedInputStream(reader, "gzip"), 2**20
    ) as stream:
        for n_records, record in enumerate(decode_records(stream), start=1):
            yield record | {"file": entry["file"]}
    if (n_records, reader.sha256.hexdigest()) != (entry["n_records"], entry["sha256"]):
        raise ValueError(f"{path} is not the file that the manifest lists")
