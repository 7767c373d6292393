"""Tests for WACZ package writes and range reads. Invalid packages are corrupted deliberately."""

import base64
import gzip
import hashlib
import json
import shutil
import zipfile
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.errors import PythonException

from matchmart.llm import queries, warc
from matchmart.llm.archive_reader import (
    list_packages,
    read_archives,
    read_index,
    read_records,
    resolve_revisits,
)
from matchmart.llm.archive_writer import write_archives
from matchmart.llm.corpus import read_table
from matchmart.llm.zip_directory import (
    InvalidPackageError,
    iter_member_blocks,
    iter_members,
)
from tests.llm.corpora import pages, read_table_rows, with_conflicting_columns
from tests.support import to_multiset

ARCHIVE_CONTENTS = {
    "é/stored.bin": bytes(range(256)) * 20,
    "deflated.txt": b"plum " * 999,
    "empty": b"",
}


def digest(html: str) -> str:
    return base64.b32encode(hashlib.sha1(html.encode()).digest()).decode()


def write_third_party_package(
    path: Path, compress_type: int = zipfile.ZIP_STORED
) -> None:
    """Write a third-party-style package with multiple WARC files and a block-gzipped index."""
    chunked_response = b"HTTP/1.1 200 OK\nTransfer-Encoding: chunked\n\n2\r\npl\r\n2;x\r\num\r\n0\r\n\r\n"
    blocks = {
        "a.warc": (b"application/http", chunked_response),
        "b.warc.gz": (b"text/plain", b"pear"),
    }
    index_lines = [b"!meta 0 {}\n"]
    with zipfile.ZipFile(path, "w") as package:
        for name, (content_type, block) in blocks.items():
            header_template = b"WARC/1.0\r\nwarc-type: resource\r\nContent-Type:\r\n %s\r\nContent-Length: %d"
            record = (
                header_template % (content_type, len(block))
                + b"\r\n\r\n"
                + block
                + b"\r\n\r\n"
            )
            record = gzip.compress(record) if name.endswith(".gz") else record
            package.writestr(f"archive/{name}", b"unindexed" + record, compress_type)
            index_entry = {
                "url": name,
                "offset": "9",
                "length": str(len(record)),
                "filename": name,
            }
            index_lines.append(f"key 2031 {json.dumps(index_entry)}\n".encode())
        compressed_index = b"".join(map(gzip.compress, index_lines))
        package.writestr("indexes/index.cdx.gz", compressed_index, zipfile.ZIP_DEFLATED)


@pytest.mark.parametrize("limit", [zipfile.ZIP64_LIMIT, 10], ids=["zip", "zip64"])
def test_reads_members_via_central_directory(tmp_path, monkeypatch, limit):
    monkeypatch.setattr(zipfile, "ZIP64_LIMIT", limit)
    with zipfile.ZipFile(tmp_path / "a.zip", "w") as package:
        package.comment = (
            b"a false PK\x05\x06 signature, with more than a record's length after it"
        )
        for name, data in ARCHIVE_CONTENTS.items():
            package.writestr(
                name, data, zipfile.ZIP_DEFLATED * name.startswith("deflated")
            )
    data = (tmp_path / "a.zip").read_bytes()
    assert (b"PK\x06\x06" in data) == (limit == 10)
    file = pa.BufferReader(data)
    assert {
        member.name: b"".join(iter_member_blocks(file, member))
        for member in iter_members(file)
    } == ARCHIVE_CONTENTS
    for truncated_data in (b"", data[:-1], data[100:]):
        with pytest.raises(InvalidPackageError):
            list(iter_members(pa.BufferReader(truncated_data)))


def test_pages_round_trip_and_packages_are_interoperable(
    spark, sample_folder, tmp_path
):
    write_archives(
        read_table(spark, sample_folder, "pages"), str(tmp_path), package_bytes=100_000
    )
    expected = read_table_rows(sample_folder, "pages", "page_id", "url", "html")
    assert to_multiset(
        read_archives(spark, str(tmp_path)), "page_id", "url", "payload"
    ) == to_multiset(
        (str(page_id), url, html.encode()) for page_id, url, html in expected
    )

    paths = list(tmp_path.glob("*.wacz"))
    assert len(paths) > 1
    with zipfile.ZipFile(paths[0]) as package:
        assert gzip.decompress(package.read("archive/data.warc.gz")).startswith(
            b"WARC/1.1\r\n"
        )
        for resource in json.loads(package.read("datapackage.json"))["resources"]:
            checksum = hashlib.sha256(package.read(resource["path"])).hexdigest()
            assert resource["hash"] == f"sha256:{checksum}"


def test_reads_only_selected_ranges_of_committed_packages(spark, tmp_path):
    rows = [(n, f"http://example.org/{n}", f"page {n}") for n in range(3)]
    output_dir = tmp_path / "a b"
    write_archives(pages(spark, rows).coalesce(1), str(output_dir))
    [path] = output_dir.glob("*.wacz")
    shutil.copy(path, output_dir / "left-by-a-lost-task.wacz")
    index_df = read_index(list_packages(spark, str(output_dir)))
    assert index_df.count() == 3

    with path.open("r+b") as file:
        file.seek(index_df.filter("url LIKE '%/1'").first().offset + 20)
        file.write(bytes(20))
    intact_df = read_records(index_df.filter("url NOT LIKE '%/1'"))
    assert to_multiset(intact_df, "payload") == to_multiset(zip([b"page 0", b"page 2"]))
    with pytest.raises(PythonException, match=path.name):
        read_records(index_df).collect()


def test_reads_third_party_packages(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 10)
    write_third_party_package(tmp_path / "a crawl.wacz")
    records_df = read_archives(spark, str(tmp_path))
    assert to_multiset(records_df, "record_type", "payload") == to_multiset(
        zip(["resource"] * 2, [b"plum", b"pear"])
    )
    write_third_party_package(tmp_path / "deflated.wacz", zipfile.ZIP_DEFLATED)
    with pytest.raises(PythonException, match="compressed twice"):
        read_archives(spark, str(tmp_path)).collect()


def test_rejects_truncated_record():
    with pytest.raises(InvalidPackageError):
        warc.read_record(
            gzip.decompress(warc.write_record({}, b"whole payload", 13))[:-9]
        )


def test_revisits_respect_min_size_and_resolve_to_original_payload(spark, tmp_path):
    rows = [(1, "a", "xy"), (2, "b", "xy"), (4, "c", "xyz"), (3, "d", "xyz")]
    write_archives(pages(spark, rows), str(tmp_path), min_revisit_bytes=3)
    records_df = resolve_revisits(
        read_archives(spark, str(tmp_path)), ["url", "payload"]
    )
    revisits_df = records_df.filter("record_type = 'revisit'")
    assert to_multiset(revisits_df, "url", "payload", "original.*") == to_multiset(
        [("c", None, "d", b"xyz")]
    )


def test_handles_edge_case_rows(spark, tmp_path):
    adversarial_html = "\r\n\r\nWARC/1.1\r\n\0é😀\r\n\r\n"
    long_html = "<p>long" * 500_000
    rows = [
        (2, None, None),
        (1, "", ""),
        (3, "a\r\nWARC-Type: x", adversarial_html),
        (None, "u", adversarial_html),
    ]
    rows += [(5, "u", long_html), (5, "u", long_html), (6, "u", long_html)]
    with_conflicting_columns(pages(spark, rows)).write.parquet(
        f"{tmp_path}/pages.parquet"
    )
    expected = [
        (1, "", None),
        (2, "", 1),
        (3, adversarial_html, None),
        (None, adversarial_html, 3),
    ]
    expected += [(5, long_html, None), (5, long_html, None), (6, long_html, 5)]
    assert to_multiset(queries.warc_round_trip(spark, str(tmp_path))) == to_multiset(
        (
            page_id,
            len(html.encode()),
            digest(html),
            "revisit" if original_id else "response",
            original_id,
        )
        for page_id, html, original_id in expected
    )


def test_empty_input_returns_no_records(spark, tmp_path):
    write_archives(pages(spark, []), str(tmp_path))
    assert read_archives(spark, str(tmp_path)).count() == 0
