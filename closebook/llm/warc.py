"""WARC archives with indexed reads: filter the index, then fetch only the matching byte ranges.

A folder contains ``archives/*.warc.gz`` and the Parquet table ``index``. Tasks access the archives
through PyArrow, so the folder must be on a file system it supports: mounted, HDFS, S3 or GCS.
"""

import hashlib
import uuid
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from itertools import chain, groupby
from typing import NamedTuple

from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closebook.llm.batches import arrow_uri, over_rows
from closebook.llm.columns import to_utf8_bytes, with_struct_fields
from closebook.llm.row_notes import AddressableRows
from closebook.llm.warc_records import (
    RESPONSE,
    CapturedPage,
    WarcRecord,
    serialize_record,
    iter_records,
    deserialize_record,
)
from closebook.operators.skew import salted_join, get_shuffle_partitions
from closebook.scratch import materialize, materialize_measured

ARCHIVE_BYTES = 1 << 30
# Cap records per archive, since a task buffers the index rows until the archive is complete.
ARCHIVE_RECORDS = 200_000

_RECORD_SCHEMA = "page_id long, url string, record_type string, refers_to long, payload_digest string, payload_bytes long"
_INDEX_SCHEMA = f"{_RECORD_SCHEMA}, archive string, offset long, length long"
_BYTES_PER_TASK = 64 << 20
_BUFFER_BYTES = 4 << 20


class ReadLimits(NamedTuple):
    """Limits for coalescing reads: the maximum gap between records (``gap_bytes``) and total size (``read_bytes``)."""

    gap_bytes: int = 64 << 10
    read_bytes: int = 8 << 20


class RecordLocation(NamedTuple):
    """A record's byte range in an archive, its expected digest, and the page it is requested for."""

    archive: str
    offset: int
    length: int
    payload_digest: str
    page_id: int | None
    url: str | None


def write_archives(
    pages_df: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
    archive_bytes: int = ARCHIVE_BYTES,
) -> DataFrame:
    """Write one record per row of ``pages_df`` (page_id, url, html) to a new folder and return its index.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the smallest id
    is written as a response, and the others as revisits that refer to it and have no payload. The index
    has one row per record: page, URL, type, digest, payload size, archive, offset and length.

    An archive is published only once complete, under a content-addressed name, and is read only if the
    index lists it. Spark commits the index, so task retries can't lose or duplicate records.

    Null html becomes an empty payload. A page is never split, even if it exceeds ``archive_bytes``. A page
    with a null id is never a revisit target. Duplicate rows produce identical records. Empty input
    produces an empty index, and extra columns are ignored.
    """
    spark = pages_df.sparkSession
    archives_uri = _archive_folder(spark, folder)
    warc_date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    captures_df = pages_df.select(
        F.col("page_id").cast("long"), F.make_valid_utf8("url"), to_utf8_bytes("html")
    )
    with_targets_df = _with_revisit_targets(
        captures_df.toDF("page_id", "url", "payload"), min_revisit_bytes
    )

    def write_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        records = (serialize_record(CapturedPage(*row), warc_date) for row in rows)
        for first_record in records:
            yield from _write_archive(
                archives_uri, chain([first_record], records), archive_bytes
            )

    over_rows(
        write_partition, with_targets_df.select(*CapturedPage._fields), _INDEX_SCHEMA
    ).write.parquet(f"{folder}/index")
    return read_index(spark, folder)


def index_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return the index for archives produced by another crawler, using one task per archive.

    Only responses and revisits are indexed. Third-party records have no page id.
    """

    def index_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        fs, archives_dir = FileSystem.from_uri(archives_uri)
        for (name,) in rows:
            with fs.open_input_stream(
                f"{archives_dir}/{name}", compression=None, buffer_size=_BUFFER_BYTES
            ) as stream:
                yield from (
                    (*record[:-1], name, offset, length)
                    for record, offset, length in iter_records(stream)
                )

    archives_uri = _archive_folder(spark, folder)
    files_df = spark.read.load(
        f"{folder}/archives", "binaryFile", pathGlobFilter="*.warc.gz"
    )
    names_df, metrics = materialize_measured(
        files_df.selectExpr("substring_index(path, '/', -1) AS name"),
        archives="count(*)",
    )
    over_rows(
        index_partition,
        names_df.repartition(max(1, metrics["archives"])),
        _INDEX_SCHEMA,
    ).write.parquet(f"{folder}/index")
    return read_index(spark, folder)


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read the index of an archive folder. Filter or join it to select the records to read."""
    return spark.read.schema(_INDEX_SCHEMA).parquet(f"{folder}/index")


def read_records(
    selection_df: DataFrame, folder: str, limits: ReadLimits = ReadLimits()
) -> DataFrame:
    """Read the stored record for each selected index row, including its ``payload`` (null for revisits).

    The selection is sorted by archive and offset, and nearby records are fetched in a single read.
    The job fails if a record is corrupt or doesn't match its index entry.
    """

    def read_partition(rows: Iterator[tuple]) -> Iterator[WarcRecord]:
        return (record for _, record in _fetch_records(archives_uri, rows, limits))

    archives_uri = _archive_folder(selection_df.sparkSession, folder)
    return over_rows(
        read_partition,
        _partition_for_reading(selection_df),
        f"{_RECORD_SCHEMA}, payload binary",
    )


def read_pages(
    selection_df: DataFrame, folder: str, limits: ReadLimits = ReadLimits()
) -> DataFrame:
    """Return (page_id, url, html) for the selected index rows, decoding the html as UTF-8.

    A revisit resolves to the html of its response, and is dropped if that response isn't in the folder.
    """

    def read_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        for location, record in _fetch_records(archives_uri, rows, limits):
            yield location.page_id, location.url, record.payload.decode(
                errors="replace"
            )

    archives_uri = _archive_folder(selection_df.sparkSession, folder)
    is_response = F.col("record_type") == RESPONSE
    join_keys = ["original", "payload_digest"]
    responses_df = read_index(selection_df.sparkSession, folder).filter(is_response)
    # Wrapping the id in a struct makes the join null-safe, so third-party records match on digest alone.
    targets_df = responses_df.selectExpr(
        "struct(page_id AS id) AS original", *RecordLocation._fields[:4]
    )
    revisits_df = selection_df.filter(~is_response).selectExpr(
        "struct(refers_to AS id) AS original", *RecordLocation._fields[3:]
    )
    revisits_df = salted_join(
        revisits_df, targets_df.dropDuplicates(join_keys), join_keys
    )
    locations_df = (
        selection_df.filter(is_response)
        .select(*RecordLocation._fields)
        .union(revisits_df.select(*RecordLocation._fields))
    )
    return over_rows(
        read_partition,
        _partition_for_reading(locations_df),
        "page_id long, url string, html string",
    )


def coalesce_reads(
    locations: Iterable[RecordLocation], limits: ReadLimits
) -> Iterator[list[RecordLocation]]:
    """Group locations that can be fetched in a single read. They must be from one archive and sorted by offset."""
    group = []
    for location in locations:
        if group and (
            location.offset - group[-1].offset - group[-1].length > limits.gap_bytes
            or location.offset + location.length - group[0].offset > limits.read_bytes
            or len(group) == ARCHIVE_RECORDS
        ):
            yield group
            group = []
        group.append(location)
    if group:
        yield group


def _archive_folder(spark: SparkSession, folder: str) -> str:
    return arrow_uri(spark, f"{folder}/archives")


def _with_revisit_targets(captures_df: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Add the original page's id and URL to each duplicate. Uses SHA-256, since SHA-1 collisions can be crafted."""
    addressable = AddressableRows(captures_df)
    content_hash = F.unhex(F.sha2("payload", 256))
    hashed_df = addressable.unplaced(
        addressable.rows.withColumns(
            {"content": content_hash, "place": addressable.place}
        )
    )
    eligible_df = materialize(
        hashed_df.filter(F.octet_length("payload") >= min_revisit_bytes).drop("payload")
    )
    first_page = F.min(
        F.when(F.isnotnull("page_id"), F.struct("page_id", "url"))
    ).alias("original")
    originals_df = materialize(
        eligible_df.groupBy("content")
        .agg(first_page, F.count("*").alias("copies"))
        .filter("copies > 1")
    )
    revisits_df = (
        salted_join(eligible_df, originals_df, ["content"])
        .filter("original IS NOT NULL AND NOT page_id <=> original.page_id")
        .select("place", "original.*")
    )
    return_schema = "original_id long, original_url string"
    original = addressable.over_notes(
        lambda _, matches: matches[0] if matches else None,
        F.col("page_id"),
        revisits_df,
        return_schema,
    )
    return with_struct_fields(addressable.rows, original)


def _write_archive(
    archives_uri: str, records: Iterator[tuple[WarcRecord, bytes]], archive_bytes: int
) -> Iterator[tuple]:
    """Write records until one archive is full, and return an iterator over their index rows."""
    fs, archives_dir = FileSystem.from_uri(archives_uri)
    fs.create_dir(archives_dir)
    temp_path = f"{archives_dir}/_draft-{uuid.uuid4().hex}"
    hasher = hashlib.sha256()
    entries = []
    size = 0
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=_BUFFER_BYTES
    ) as stream:
        for record, member in records:
            stream.write(member)
            hasher.update(member)
            entries.append((record, size, len(member)))
            size += len(member)
            if size >= archive_bytes or len(entries) == ARCHIVE_RECORDS:
                break
    name = (
        f"part-{TaskContext.get().partitionId():05}-{hasher.hexdigest()[:24]}.warc.gz"
    )
    fs.move(temp_path, f"{archives_dir}/{name}")
    return ((*record[:-1], name, offset, length) for record, offset, length in entries)


def _partition_for_reading(selection_df: DataFrame) -> DataFrame:
    """Range-partition and sort the locations. Partitions are sized by bytes to read, which far exceed the index size."""
    locations_df, metrics = materialize_measured(
        selection_df.select(*RecordLocation._fields), size="coalesce(sum(length), 0)"
    )
    num_partitions = max(
        get_shuffle_partitions(selection_df.sparkSession),
        metrics["size"] // _BYTES_PER_TASK,
    )
    return locations_df.repartitionByRange(
        num_partitions, "archive", "offset", "page_id"
    ).sortWithinPartitions("archive", "offset")


def _fetch_records(
    archives_uri: str, rows: Iterator[tuple], limits: ReadLimits
) -> Iterator[tuple[RecordLocation, WarcRecord]]:
    fs, archives_dir = FileSystem.from_uri(archives_uri)
    for archive, locations in groupby(
        map(RecordLocation._make, rows), lambda location: location.archive
    ):
        with fs.open_input_file(f"{archives_dir}/{archive}") as file:
            for group in coalesce_reads(locations, limits):
                start = group[0].offset
                data = memoryview(
                    file.read_at(group[-1].offset + group[-1].length - start, start)
                )
                for location in group:
                    record = deserialize_record(
                        data[location.offset - start :][: location.length]
                    )
                    if not record or record.payload_digest != location.payload_digest:
                        raise ValueError(
                            f"The record at {location.offset} of {archive} isn't the one in the index"
                        )
                    yield location, record
