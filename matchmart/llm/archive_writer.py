"""Write pages as WACZ packages: ZIP files containing a WARC file and its index.

Each task writes uniquely named packages, and Spark commits their list as the folder's manifest.
Orphan files from failed or retried tasks are not in the manifest, so they are never read.
"""

import hashlib
import json
import uuid
import zipfile
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnull,
    length,
    lit,
    make_valid_utf8,
    md5,
    regexp_replace,
    sha2,
    struct,
    to_json,
    when,
)

from matchmart.llm import warc
from matchmart.llm.arrays import iter_batch_slices
from matchmart.llm.frames import integer_id
from matchmart.operators.broadcasts import broadcast_if_small
from matchmart.operators.joins import join_skewed
from matchmart.storage.files import HadoopDirectory

MANIFEST = "manifest"
WARC_NAME = "data.warc.gz"
PACKAGE_BYTES, PACKAGE_RECORDS = 1 << 30, 100_000
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _record_id() -> Column:
    """Derive a deterministic UUID from the page, so revisits can reference records across tasks."""
    hex_digest = md5(to_json(struct("page_id", "url", "content")))
    return regexp_replace(
        hex_digest, "(.{8})(.{4})(.{4})(.{4})(.{12})", "<urn:uuid:$1-$2-$3-$4-$5>"
    )


def _deduplicate_payloads(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Return each page's payload and record id, plus the ``original`` that a revisit refers to."""
    payload = coalesce(col("html").cast("string"), lit("")).cast("binary")
    records = pages.select(
        integer_id("page_id"),
        make_valid_utf8(col("url").cast("string")).alias("url"),
        payload.alias("payload"),
        sha2(payload, 256).alias("content"),
    ).withColumn("record_id", _record_id())

    sort_key = struct(isnull("page_id").alias("no_id"), "page_id", "record_id", "url")
    by_content = records.filter(length("payload") >= min_revisit_bytes).groupBy(
        "content"
    )
    canonical_records = by_content.agg(
        F.min(sort_key).alias("original"), count("*").alias("copies")
    )
    originals = broadcast_if_small(
        canonical_records.filter("copies > 1").drop("copies")
    )
    revisit_target = when(
        col("original.record_id") != col("record_id"), col("original")
    )
    joined = join_skewed(records, originals, ["content"], "left")
    return joined.withColumn("original", revisit_target).drop("content")


def _serialize_record(page: dict, digest: str, date: str) -> bytes:
    original = page["original"]
    payload = page["payload"]
    headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": page["record_id"],
        "WARC-Date": date,
        "WARC-Target-URI": warc.sanitize_target_uri(page["url"]),
        "WARC-Payload-Digest": digest,
        "WARC-Page-ID": page["page_id"],
    }
    if original:
        headers["WARC-Profile"] = REVISIT_PROFILE
        headers["WARC-Refers-To"] = original["record_id"]
        headers["WARC-Refers-To-Target-URI"] = warc.sanitize_target_uri(original["url"])
        headers["WARC-Refers-To-Date"] = date
    return warc.write_record(headers, b"" if original else payload, len(payload))


def _build_resource_entry(path: str, size: int, sha256: str) -> dict:
    return {
        "name": path.split("/")[-1],
        "path": path,
        "hash": f"sha256:{sha256}",
        "bytes": size,
    }


def _fill_package(
    package: zipfile.ZipFile,
    pages: Iterator[dict],
    capture_time: datetime,
    max_bytes: int,
) -> int:
    """Write pages until the size or record limit is reached, and return the number written."""
    date = f"{capture_time:%Y-%m-%dT%H:%M:%SZ}"
    timestamp = f"{capture_time:%Y%m%d%H%M%S}"
    index_lines = []
    size = 0
    checksum = hashlib.sha256()
    page_lines = [
        json.dumps({"format": "json-pages-1.0", "id": "pages", "title": "All Pages"})
    ]
    with package.open(f"archive/{WARC_NAME}", "w", force_zip64=True) as archive:
        for page in pages:
            digest = f"sha1:{warc.payload_digest(page['payload'])}"
            record, url = _serialize_record(
                page, digest, date
            ), warc.sanitize_target_uri(page["url"])
            mime = "warc/revisit" if page["original"] else "text/html"
            location = {"offset": size, "length": len(record), "filename": WARC_NAME}
            index_lines.append(
                warc.format_index_line(
                    url, timestamp, mime=mime, status=200, digest=digest, **location
                )
            )
            page_lines.append(json.dumps({"url": url, "ts": date}))
            size += archive.write(record)
            checksum.update(record)
            if size >= max_bytes or len(index_lines) == PACKAGE_RECORDS:
                break

    resources = [
        _build_resource_entry(f"archive/{WARC_NAME}", size, checksum.hexdigest())
    ]
    metadata_files = {
        "indexes/index.cdxj": "".join(sorted(index_lines)),
        "pages/pages.jsonl": "\n".join(page_lines),
    }
    for path, text in metadata_files.items():
        package.writestr(path, data := text.encode())
        resources.append(
            _build_resource_entry(path, len(data), hashlib.sha256(data).hexdigest())
        )
    descriptor = {
        "profile": "data-package",
        "wacz_version": "1.1.1",
        "resources": resources,
    }
    package.writestr("datapackage.json", json.dumps(descriptor))
    return len(index_lines)


def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
    package_bytes: int = PACKAGE_BYTES,
) -> None:
    """Write one record per row to a new folder, which PyArrow must reach from every executor.

    The payload is the UTF-8 encoded html, with null treated as empty. Identical payloads of at least
    ``min_revisit_bytes`` are deduplicated: the page with the lowest id (nulls last) is written as a
    response and the rest as revisits. Duplicate rows produce duplicate records. A null url becomes
    'about:blank'.
    """
    root_uri = HadoopDirectory(pages.sparkSession, folder).uri()
    capture_time = (captured_at or datetime.now(UTC)).astimezone(UTC)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, path = fs.FileSystem.from_uri(root_uri)
        rows = (
            row
            for batch in iter_batch_slices(batches, "payload")
            for row in batch.to_pylist()
        )
        for first_row in rows:
            filename = f"{uuid.uuid4().hex}.wacz"
            filesystem.create_dir(path)
            stream = filesystem.open_output_stream(
                f"{path}/{filename}", None, buffer_size=1 << 20
            )
            with stream, zipfile.ZipFile(stream, "w") as package:
                record_count = _fill_package(
                    package, chain([first_row], rows), capture_time, package_bytes
                )
            yield pa.record_batch(
                {"package": [f"{root_uri}/{filename}"], "records": [record_count]}
            )

    records = _deduplicate_payloads(pages, min_revisit_bytes)
    records.mapInArrow(write_partition, "package string, records long").write.parquet(
        f"{folder}/{MANIFEST}"
    )
