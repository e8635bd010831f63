"""Write and read web pages as sharded WARC archives.

Records are range-partitioned and sorted by URL. One task writes each partition, with one gzip
member per record, and rolls over to a new file when the next record would exceed the size limit.
File names and contents depend only on the pages and the arguments. Each file is written under a
temporary name and renamed once complete, so task retries are idempotent. The manifest is written
last and commits the archive: readers open only the files it lists.
"""

from __future__ import annotations

import gzip
import hashlib
import json
import math
import uuid
import zlib
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    lit,
    octet_length,
    sha1,
    shiftrightunsigned,
    sort_array,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from ledgerhound.functions.shipping import register_pickle_by_value
from ledgerhound.functions.values import to_lossless_json
from ledgerhound.llm.expressions import text_or_empty
from ledgerhound.llm.warc_records import format_record, parse_records
from ledgerhound.operators.joins import lookup_join
from ledgerhound.operators.slicing import MAX_SLICES, SLICE, RangeSlicing
from ledgerhound.sources import folders
from ledgerhound.sources.scratch import workspace

register_pickle_by_value(__name__)

MAX_FILE_BYTES = 1_000_000_000
RANGE_BYTES = 16 * 1024 * 1024
MIN_REVISIT_BYTES = 1000
EPOCH = "1970-01-01T00:00:00Z"

_MANIFEST_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "records": pa.int64(),
        "bytes": pa.int64(),
        "sha256": pa.string(),
    }
)
_RECORD_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_type": pa.string(),
        "refers_to": pa.int64(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
        "file": pa.string(),
    }
)
_SORT_KEYS = ("url", "page_id", "digest")
_HEADER_BYTES = 500
_SAMPLED_KEYS_PER_RANGE = 32
_READ_BATCH_BYTES = 4 * 1024 * 1024
_GZIP_WBITS = 16 + zlib.MAX_WBITS


def write_warc(
    pages: DataFrame,
    path: str,
    date: str = EPOCH,
    file_bytes: int = MAX_FILE_BYTES,
    range_bytes: int = RANGE_BYTES,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
) -> DataFrame:
    """Write one record per row of ``page_id``, ``url`` and ``html``, and return the manifest.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest id is
    the response record and the others are revisit records that refer to it. ``path`` must not
    contain a committed archive, and must be accessible to PyArrow on every executor.

    Other columns are ignored. Null html becomes an empty payload. A null or empty URL reads back
    as null, and invalid URI characters are percent-encoded. A null id stays null and ranks lowest;
    ties on id go to the largest URL, and duplicate rows produce duplicate records. A record larger
    than ``file_bytes`` gets its own file. Empty input produces an empty manifest.
    """
    spark = pages.sparkSession
    if folders.exists(spark, f"{path}/manifest/_SUCCESS"):
        raise FileExistsError(f"{path} already holds an archive")
    payload = text_or_empty("html").cast("binary")
    records = pages.select(
        col("page_id").cast("long"),
        col("url").cast("string"),
        payload.alias("payload"),
        sha1(payload).alias("digest"),
        octet_length(payload).alias("size"),
    )
    page_key = struct("page_id", "url")

    with workspace(spark) as materialize:
        metadata = materialize(records.drop("payload"))
        dedup_candidates = metadata.where(col("size") >= min_revisit_bytes)
        payload_groups = dedup_candidates.groupBy("digest", "size").agg(
            F.max(page_key).alias("original"), count("*").alias("copies")
        )
        originals = materialize(payload_groups.where("copies > 1").drop("copies"))
        is_revisit = col("original") != page_key
        deduplicated = lookup_join(
            records, originals, ["digest", "size"], "left"
        ).withColumns(
            {
                "original": when(is_revisit, col("original")),
                "payload": when(is_revisit, None).otherwise(col("payload")),
            }
        )

        ranges = _plan_range_partitions(metadata, range_bytes)
        partitioned = ranges.assign(deduplicated).repartitionById(ranges.size, SLICE)
        write_partition = partial(
            _write_ranges, folders.qualified(spark, path), date, file_bytes
        )
        manifest = partitioned.sortWithinPartitions(SLICE, *_SORT_KEYS).mapInArrow(
            write_partition, from_arrow_schema(_MANIFEST_SCHEMA)
        )
        staging_path = f"{path}/_pending/manifest-{uuid.uuid4().hex}"
        manifest.write.json(staging_path)
        folders.move(spark, staging_path, f"{path}/manifest")
    return read_manifest(spark, path)


def read_manifest(spark: SparkSession, path: str) -> DataFrame:
    """Return ``file``, ``records``, ``bytes`` and ``sha256`` for each committed archive file."""
    if not folders.exists(spark, f"{path}/manifest/_SUCCESS"):
        raise FileNotFoundError(f"{path} holds no committed archive")
    return spark.read.json(
        f"{path}/manifest", from_arrow_schema(_MANIFEST_SCHEMA), mode="FAILFAST"
    )


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Stream the records of a committed archive, failing on corrupt or truncated files.

    Returns ``page_id``, ``url``, ``record_type``, ``refers_to``, ``payload_bytes``,
    ``payload_digest`` (hex SHA-1), ``payload`` and ``file``. A revisit record has a null payload,
    but reports the size and digest of the original payload.
    """
    manifest = read_manifest(spark, path)
    read_partition = partial(_read_files, folders.qualified(spark, path))
    partitioned = manifest.repartitionByRange(max(1, manifest.count()), "file")
    return partitioned.mapInArrow(read_partition, from_arrow_schema(_RECORD_SCHEMA))


def _plan_range_partitions(metadata: DataFrame, range_bytes: int) -> RangeSlicing:
    """Compute sort key boundaries for range partitions of similar size in bytes.

    Keys are sampled by hash, weighted by record size. Unlike Spark's range partitioner, this
    gives the same boundaries regardless of how the input is partitioned.
    """
    row_bytes = col("size").cast("long") + _HEADER_BYTES
    row_count, total = metadata.agg(
        count("*"), coalesce(F.sum(row_bytes), lit(1))
    ).first()
    range_count = min(math.ceil(total / range_bytes), MAX_SLICES)

    unit_hash = shiftrightunsigned(xxhash64(*_SORT_KEYS), 11) / 2**53
    sample = metadata.where(
        unit_hash < row_bytes * (range_count * _SAMPLED_KEYS_PER_RANGE / total)
    )
    sort_key = struct(*(col(name).alias(f"_k{i}") for i, name in enumerate(_SORT_KEYS)))
    keys = sample.agg(sort_array(collect_set(sort_key)).alias("keys"))
    scale_sql = f"* {range_count}L div size(keys)"
    bounds_sql = (
        f"filter(keys, (key, i) -> i > 0 AND i {scale_sql} > (i - 1) {scale_sql})"
    )
    bounds = json.loads(keys.select(to_lossless_json(bounds_sql)).first()[0])
    return RangeSlicing(
        _SORT_KEYS, keys.schema["keys"].dataType.elementType, bounds, row_count, False
    )


def _write_ranges(
    uri: str, date: str, file_bytes: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    file_system, folder = FileSystem.from_uri(uri)
    file_system.create_dir(f"{folder}/_pending")
    pages = (page for batch in batches for page in batch.to_pylist())
    for range_id, range_pages in groupby(pages, itemgetter(SLICE)):
        members = (_gzip_member(format_record(page, date)) for page in range_pages)
        for file_number, group in groupby(
            _assign_file_numbers(members, file_bytes), itemgetter(0)
        ):
            name = f"part-{range_id:05d}-{file_number:05d}.warc.gz"
            entry = _write_file(file_system, folder, name, map(itemgetter(1), group))
            yield pa.RecordBatch.from_pylist([entry], _MANIFEST_SCHEMA)


def _gzip_member(record: bytes) -> bytes:
    compressor = zlib.compressobj(wbits=_GZIP_WBITS)
    return compressor.compress(record) + compressor.flush()


def _assign_file_numbers(
    members: Iterable[bytes], file_bytes: int
) -> Iterator[tuple[int, bytes]]:
    """Assign each compressed record a file number, rolling over at the ``file_bytes`` limit."""
    file_number = current_bytes = 0
    for member in members:
        if current_bytes and current_bytes + len(member) > file_bytes:
            file_number, current_bytes = file_number + 1, 0
        current_bytes += len(member)
        yield file_number, member


def _write_file(
    file_system: FileSystem, folder: str, name: str, members: Iterable[bytes]
) -> dict:
    temp_path = f"{folder}/_pending/{name}.{uuid.uuid4().hex}"
    checksum = hashlib.sha256()
    record_count = 0
    size = 0
    with file_system.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as stream:
        for member in members:
            stream.write(member)
            checksum.update(member)
            record_count, size = record_count + 1, size + len(member)
    file_system.move(temp_path, f"{folder}/{name}")
    return {
        "file": name,
        "records": record_count,
        "bytes": size,
        "sha256": checksum.hexdigest(),
    }


def _read_files(
    uri: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    file_system, folder = FileSystem.from_uri(uri)
    for entry in (entry for batch in batches for entry in batch.to_pylist()):
        name = entry["file"]
        buffer = []
        buffer_bytes = 0
        record_count = 0
        with file_system.open_input_stream(
            f"{folder}/{name}", compression=None
        ) as stream:
            for record_count, record in enumerate(
                parse_records(gzip.open(stream)), start=1
            ):
                buffer.append(record | {"file": name})
                buffer_bytes += record["payload_bytes"] + _HEADER_BYTES
                if buffer_bytes >= _READ_BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(buffer, _RECORD_SCHEMA)
                    buffer, buffer_bytes = [], 0
        if record_count != entry["records"]:
            raise ValueError(
                f"{name} holds {record_count} records instead of {entry['records']}"
            )
        yield pa.RecordBatch.from_pylist(buffer, _RECORD_SCHEMA)
