"""Read WARC records from ZIP packages (WACZ) without extracting them.

``read_index`` parses each package's central directory, locates its stored WARC files and loads its
indexes into a DataFrame of byte ranges, which callers can filter. ``read_records`` fetches only
the remaining ranges and parallelizes reads even within a single package.

A corrupt package fails the job with an error naming it, so records are never silently dropped.
"""

from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, struct
from pyspark.sql.pandas.types import from_arrow_schema

from matchmart.llm import warc
from matchmart.llm.archive_writer import MANIFEST
from matchmart.llm.zip_directory import (
    STORED,
    InvalidPackageError,
    ZipMember,
    read_data_offset,
    iter_member_blocks,
    iter_members,
)
from matchmart.operators.joins import join_skewed
from matchmart.storage.files import HadoopDirectory

# Records starting in the same split share a task, which coalesces reads across gaps up to MAX_GAP.
SPLIT_BYTES, MAX_GAP = 1 << 20, 1 << 16
INDEX_BATCH_SIZE = 10_000

LOCATION_FIELDS = {"package": pa.string(), "offset": pa.int64(), "length": pa.int64()}
INDEX_FIELDS = ("url", "timestamp", "mime", "digest")
INDEX_SCHEMA = pa.schema(LOCATION_FIELDS | dict.fromkeys(INDEX_FIELDS, pa.string()))
WARC_HEADERS = {
    "record_type": "warc-type",
    "record_id": "warc-record-id",
    "refers_to": "warc-refers-to",
    "page_id": "warc-page-id",
    "url": "warc-target-uri",
    "date": "warc-date",
    "declared_digest": "warc-payload-digest",
}
HTTP_HEADERS = {"content_type": "content-type", "content_encoding": "content-encoding"}
TEXT_FIELDS = dict.fromkeys(
    [*WARC_HEADERS, *HTTP_HEADERS, "payload_digest"], pa.string()
)
RECORD_SCHEMA = pa.schema(LOCATION_FIELDS | TEXT_FIELDS | {"payload": pa.binary()})


def list_packages(spark: SparkSession, folder: str) -> DataFrame:
    """List ``package`` URIs from the folder's manifest, falling back to all its WACZ files."""
    if HadoopDirectory(spark, folder).has(MANIFEST):
        return spark.read.parquet(f"{folder}/{MANIFEST}").select("package")
    files = spark.read.load(
        folder, "binaryFile", pathGlobFilter="*.wacz", recursiveFileLookup=True
    )
    return files.select(col("_metadata.file_path").alias("package"))


@contextmanager
def _open_package(package: str) -> Iterator[pa.NativeFile]:
    filesystem, path = fs.FileSystem.from_uri(package)
    with filesystem.open_input_file(path) as file:
        try:
            yield file
        except InvalidPackageError as error:
            raise InvalidPackageError(f"{package}: {error}") from error


def _filter_by_extension(members: list[ZipMember], *extensions: str) -> list[ZipMember]:
    return [
        member
        for member in members
        if member.name.removesuffix(".gz").endswith(extensions)
    ]


def _read_index_rows(package: str) -> Iterator[dict]:
    with _open_package(package) as file:
        members = list(iter_members(file))
        archives = {
            member.name.split("/")[-1]: member
            for member in _filter_by_extension(members, ".warc")
        }
        indexes = _filter_by_extension(members, ".cdx", ".cdxj")
        if any(member.method != STORED for member in archives.values()):
            raise InvalidPackageError(
                "its WARC files are compressed twice, so have no ranges to read"
            )
        if archives and not indexes:
            raise InvalidPackageError("it has no index")
        data_offsets = {
            name: read_data_offset(file, member) for name, member in archives.items()
        }

        for index in indexes:
            blocks = iter_member_blocks(file, index)
            decompressed = (
                warc.decompress_gzip(blocks) if index.name.endswith(".gz") else blocks
            )
            for entry in warc.parse_index_entries(decompressed):
                name = entry["filename"].split("/")[-1]
                offset, length = int(entry["offset"]), int(entry["length"])
                if name not in archives or offset + length > archives[name].size:
                    raise InvalidPackageError(f"its index points outside {name}")
                yield entry | dict(
                    zip(LOCATION_FIELDS, (package, data_offsets[name] + offset, length))
                )


def read_index(packages: DataFrame) -> DataFrame:
    """Return one row per record: package, offset and length in it, url, timestamp, mime and digest.

    Duplicate packages are read once and nulls are ignored.
    """

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        uris = (uri for batch in batches for uri in batch["package"].to_pylist())
        rows = (row for uri in uris for row in _read_index_rows(uri))
        while chunk := list(islice(rows, INDEX_BATCH_SIZE)):
            yield pa.RecordBatch.from_pylist(chunk, INDEX_SCHEMA)

    # Each row is tiny but expensive to process, so AQE must not coalesce these partitions.
    num_partitions = int(packages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    partitioned = (
        packages.select("package")
        .dropna()
        .repartition(num_partitions, "package")
        .distinct()
    )
    return partitioned.mapInArrow(read_partition, from_arrow_schema(INDEX_SCHEMA))


def _group_nearby_ranges(locations: Iterable[dict]) -> Iterator[list[dict]]:
    group = []
    for location in locations:
        if (
            group
            and location["offset"] > group[-1]["offset"] + group[-1]["length"] + MAX_GAP
        ):
            yield group
            group = []
        group.append(location)
    yield group


def _read_record_rows(file: pa.NativeFile, locations: list[dict]) -> Iterator[dict]:
    start = locations[0]["offset"]
    data = file.read_at(
        max(location["offset"] + location["length"] for location in locations) - start,
        start,
    )
    for location in locations:
        offset = location["offset"] - start
        warc_headers, http_headers, payload = warc.read_record(
            data[offset : offset + location["length"]]
        )
        row = location | {
            column: warc_headers.get(name) for column, name in WARC_HEADERS.items()
        }
        row |= {column: http_headers.get(name) for column, name in HTTP_HEADERS.items()}
        if row["record_type"] != "revisit":
            row |= {"payload": payload, "payload_digest": warc.payload_digest(payload)}
        yield row


def read_records(index: DataFrame) -> DataFrame:
    """Read the WARC record for each index row, with its main headers as columns.

    ``payload_digest`` is computed from the ``payload`` that was read. Both are null for revisits.
    """

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        locations = (location for batch in batches for location in batch.to_pylist())
        for (package, _), split in groupby(locations, itemgetter("package", "split")):
            with _open_package(package) as file:
                rows = [
                    row
                    for group in _group_nearby_ranges(split)
                    for row in _read_record_rows(file, group)
                ]
            yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)

    num_partitions = int(index.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    splits = index.select(
        *LOCATION_FIELDS, expr(f"offset div {SPLIT_BYTES}").alias("split")
    )
    partitioned = splits.repartition(
        num_partitions, "package", "split"
    ).sortWithinPartitions("package", "offset")
    return partitioned.mapInArrow(read_partition, from_arrow_schema(RECORD_SCHEMA))


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Read all records from every package in a folder."""
    return read_records(read_index(list_packages(spark, folder)))


def resolve_revisits(records: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add an ``original`` struct of ``columns`` from a revisit's target, or from the record itself.

    It is null if the target is not in ``records``. The input is scanned three times, so persist it.
    """
    is_revisit = col("record_type").eqNullSafe("revisit")
    originals = records.where(~is_revisit).withColumn("original", struct(*columns))
    targets = originals.select(
        col("record_id").alias("refers_to"), "original"
    ).distinct()
    return originals.unionByName(
        join_skewed(records.where(is_revisit), targets, ["refers_to"], "left")
    )
