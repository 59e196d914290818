"""Write web pages to a sharded WARC archive that is byte-identical across runs.

Pages are range-partitioned by id using deterministic boundaries. Each shard is written as a
series of files, rolled by compressed size. Files are written to a temporary path and then
renamed, so a failed task leaves no partial output and retries are idempotent. The archive is
committed by moving its manifest into place, and readers open only the files it lists.
"""

import hashlib
import io
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    concat,
    count,
    floor,
    length,
    lit,
    lpad,
    make_valid_utf8,
    pmod,
    sha1,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema

from postlake import filesystem
from postlake.filesystem import ManagedFolder
from postlake.llm.batches import SLICE_BYTES, slice_batches
from postlake.llm.warc_records import (
    Capture,
    encode_warcinfo_record,
    encode_page_record,
    read_pages,
)
from postlake.objectstore import ObjectStore
from postlake.operators.joins import lookup_join
from postlake.schemas import BINARY, LONG, STRING, record
from postlake.workspace import materialize_with_metrics, scratch_scope

MANIFEST = record(file=STRING, n_records=LONG, n_bytes=LONG, sha256=STRING)
RECORD = record(
    page_id=LONG,
    url=STRING,
    record_id=STRING,
    record_type=STRING,
    refers_to=LONG,
    refers_to_record=STRING,
    payload_bytes=LONG,
    payload_digest=STRING,
    payload=BINARY,
    file=STRING,
)

MANIFEST_FOLDER = "manifest"
MAX_FILE_BYTES = 1_000_000_000
# Smaller payloads are not deduplicated, as a revisit record would save almost no space.
MIN_REVISIT_BYTES = 1000
UNKNOWN_TIME = datetime(1970, 1, 1, tzinfo=UTC)

# Default target shard count, and the minimum and maximum uncompressed shard size.
_FEW_SHARDS = 24
_SMALLEST_SHARD = 2 << 20
_LARGEST_SHARD = 8 << 30
# Keys sampled per shard to balance shard sizes. Only these are collected to the driver.
_SAMPLES_PER_SHARD = 16
_HEADER_BYTES = 600


def _with_digest_and_key(pages: DataFrame) -> DataFrame:
    """Add the payload ``digest`` and a sort ``key`` built from the id, digest and URL hash."""
    page_id = col("page_id").cast("long")
    payload = coalesce(col("html").cast("binary"), lit(b""))
    url = make_valid_utf8(col("url"))
    cleaned = pages.select(
        page_id.alias("page_id"), url.alias("url"), payload.alias("payload")
    )
    sortable_id = lpad(F.hex(page_id.bitwiseXOR(lit(-(1 << 63)))), 16, "0")
    url_hash = F.hex(xxhash64("url"))
    key = concat(coalesce(sortable_id, lit("-")), "digest", url_hash)
    return cleaned.withColumn("digest", sha1("payload")).withColumn("key", key)


def _build_shard_column(index: DataFrame, shard_bytes: int) -> tuple[Column, int]:
    """Range-partition ``key`` into shards of similar byte size; return the shard column and count.

    Spark's range partitioner samples randomly. Sampling by hash keeps the boundaries deterministic.
    """
    stride = max(shard_bytes // _SAMPLES_PER_SHARD, 1)
    span_end = pmod(xxhash64("key"), lit(stride)) + col("n_bytes") + _HEADER_BYTES
    sampled = index.select("key", floor(span_end / stride).alias("n_marks")).where(
        "n_marks > 0"
    )
    counts = (
        sampled.groupBy("key")
        .agg(F.sum("n_marks").alias("n_marks"))
        .toArrow()
        .sort_by("key")
    )
    shards_filled = np.cumsum(counts["n_marks"].to_numpy()) // _SAMPLES_PER_SHARD
    bounds = np.array(counts["key"].to_pylist(), bytes)[
        np.diff(shards_filled, prepend=0) > 0
    ]
    broadcast_bounds = index.sparkSession.sparkContext.broadcast(bounds)

    @arrow_udf("int")
    def assign_shard(keys: pa.Array) -> pa.Array:
        shard_ids = np.searchsorted(
            broadcast_bounds.value, np.array(keys.to_pylist(), bytes)
        )
        return pa.array(shard_ids, pa.int32())

    return assign_shard("key"), len(bounds) + 1


def _find_duplicate_payloads(index: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Return the ``key`` and ``original`` capture of each page with a duplicated payload."""
    candidates = index.where(col("n_bytes") >= min_revisit_bytes)
    originals = (
        candidates.groupBy("digest")
        .agg(
            F.max(struct(*Capture._fields)).alias("original"),
            count("*").alias("n_pages"),
        )
        .where("n_pages > 1")
    )
    return lookup_join(candidates, originals, ["digest"]).select("key", "original")


def _members(rows: Iterable[dict], date: str) -> Iterator[bytes]:
    """Encode rows as WARC records. Rows must be sorted by key, with duplicate markers first."""
    for key, key_rows in groupby(rows, itemgetter("key")):
        original, occurrence = None, 0
        for row in key_rows:
            if row["payload"] is None:
                original = Capture(**row["original"])
                continue
            is_original = not original or (original.key == key and not occurrence)
            page = Capture(key, row["page_id"], row["url"])
            refers_to = None if is_original else original
            yield encode_page_record(page, occurrence, row["payload"], refers_to, date)
            occurrence += 1


class _RollingWriter:
    """Streams a shard into size-limited files. An oversized record gets a file of its own."""

    def __init__(
        self, store: ObjectStore, members: Iterator[bytes], max_bytes: int, date: str
    ):
        self._store = store
        self._members = members
        self._max_bytes = max_bytes
        self._date = date
        self._waiting = next(members, None)

    def write_files(self, shard_id: int) -> list[dict]:
        """Write all records and return the manifest entry for each file."""
        entries: list[dict] = []
        while self._waiting:
            entry = {
                "file": f"{shard_id:06d}-{len(entries):05d}.warc.gz",
                "n_records": 0,
            }
            self._store.write(entry["file"], self._fill(entry))
            entries.append(entry)
        return entries

    def _fill(self, entry: dict) -> Iterator[bytes]:
        yield (warcinfo := encode_warcinfo_record(entry["file"], self._date))
        n_bytes = len(warcinfo)
        checksum = hashlib.sha256(warcinfo)
        while member := self._waiting:
            if entry["n_records"] and n_bytes + len(member) > self._max_bytes:
                break
            yield member
            checksum.update(member)
            n_bytes += len(member)
            entry["n_records"] += 1
            self._waiting = next(self._members, None)
        entry.update(n_bytes=n_bytes, sha256=checksum.hexdigest())


def write_warc(
    pages: DataFrame,
    folder: str,
    captured_at: datetime = UNKNOWN_TIME,
    max_file_bytes: int = MAX_FILE_BYTES,
    shard_bytes: int | None = None,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
) -> DataFrame:
    """Write one WARC record per row of ``page_id``, ``url`` and ``html``; return the manifest.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest id is
    written as a response and the rest, including exact duplicates of that row, as revisits. Null
    HTML becomes an empty payload, a null or empty URL becomes ``about:blank``, and a null id sorts
    first and stays null. Other columns are ignored. Empty input produces an archive with no WARC
    files. A failed run can be retried in the same folder; a committed archive is never overwritten.

    Payloads are shuffled only once, as sharding and deduplication work on their digests.
    """
    spark = pages.sparkSession
    root = filesystem.qualify(spark, folder)
    date = f"{captured_at.astimezone(UTC):%FT%TZ}"
    if filesystem.exists(spark, f"{root}/{MANIFEST_FOLDER}"):
        raise FileExistsError(f"{folder} holds an archive already")

    def write_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in slice_batches(batches, "payload")
            for row in batch.to_pylist()
        )
        for shard_id, shard_rows in groupby(rows, itemgetter("shard")):
            members = _members(shard_rows, date)
            writer = _RollingWriter(ObjectStore(root), members, max_file_bytes, date)
            yield pa.RecordBatch.from_pylist(
                writer.write_files(shard_id), to_arrow_schema(MANIFEST)
            )

    keyed = _with_digest_and_key(pages)
    staging = ManagedFolder(spark, root, f"_{MANIFEST_FOLDER}")
    with scratch_scope():
        index, metrics = materialize_with_metrics(
            keyed.withColumn("n_bytes", length("payload").cast("long")).drop("payload"),
            n_bytes=F.sum(col("n_bytes") + _HEADER_BYTES),
        )
        target_bytes = (metrics["n_bytes"] or 0) // _FEW_SHARDS
        shard_bytes = shard_bytes or min(
            max(target_bytes, _SMALLEST_SHARD), _LARGEST_SHARD
        )
        shard_col, n_shards = _build_shard_column(index, shard_bytes)
        duplicate_markers = _find_duplicate_payloads(index, min_revisit_bytes)
        (
            keyed.drop("digest")
            .unionByName(duplicate_markers, allowMissingColumns=True)
            .withColumn("shard", shard_col)
            .repartitionById(n_shards, "shard")
            .sortWithinPartitions("key", col("payload").isNotNull())
            .mapInArrow(write_shards, MANIFEST)
            .write.json(staging.path)
        )
    filesystem.move(spark, staging.path, f"{root}/{MANIFEST_FOLDER}")
    return read_manifest(spark, root)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Return the files of a committed archive with their record counts, sizes and checksums."""
    return spark.read.schema(MANIFEST).json(
        f"{folder}/{MANIFEST_FOLDER}", mode="FAILFAST"
    )


def _read_file(store: ObjectStore, entry: dict, payloads: bool) -> Iterator[list[dict]]:
    """Yield the records of one file in batches of bounded size."""
    if store.info(entry["file"]).size != entry["n_bytes"]:
        raise ValueError(
            f"{entry['file']} does not have the size that the manifest states"
        )
    records, n_bytes = [], 0
    with io.BufferedReader(store.open(entry["file"], "gzip"), 1 << 20) as stream:
        for page in read_pages(stream):
            payload = page["payload"] if payloads else None
            records.append(page | {"payload": payload, "file": entry["file"]})
            if (n_bytes := n_bytes + _HEADER_BYTES + len(payload or b"")) > SLICE_BYTES:
                yield records
                records, n_bytes = [], 0
    yield records


def read_warc(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """Read an archive as one ``RECORD`` row per page, using one task per file.

    All digests are verified, and a corrupt, truncated or missing file fails the read. ``payload``
    is null for revisit records, and for all records when ``payloads`` is false.
    """
    root = filesystem.qualify(spark, folder)
    manifest = read_manifest(spark, root)
    schema = to_arrow_schema(RECORD)

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in (entry for batch in batches for entry in batch.to_pylist()):
            for records in _read_file(ObjectStore(root), entry, payloads):
                yield pa.RecordBatch.from_pylist(records, schema)

    partitioned_manifest = manifest.repartitionByRange(max(manifest.count(), 1), "file")
    return partitioned_manifest.mapInArrow(read_files, RECORD)
