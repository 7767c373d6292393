"""Detect licences by matching digests of normalised text.

Normalisation removes the ways in which two copies of a licence may differ: case, punctuation,
whitespace, list numbering, copyright lines and spelling variants. The SHA-256 digest of the result
is hash-joined to a catalogue of digests. Each paragraph and line is looked up as well as the whole
document, to find headers and notices in documents that are not licence files. Changing a word
makes it a different licence, so there are no partial matches.
"""

from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_sort,
    broadcast,
    col,
    collect_set,
    concat,
    isnotnull,
    lit,
    lower,
    posexplode_outer,
    regexp_replace,
    replace,
    sha2,
    size,
    split,
    url_decode,
    when,
)

from matchmart.llm.frames import stored, sanitize_text
from matchmart.llm.license_texts import (
    PUBLISHED_DIGESTS,
    TERMS_ONLY_DIGESTS,
    iter_known_texts,
)

# Maps spelling variants that are equivalent in a licence to their canonical form.
EQUIVALENT_SPELLINGS = {
    "&": "and",
    "acknowledgement": "acknowledgment",
    "analogue": "analog",
    "analyse": "analyze",
    "artefact": "artifact",
    "authoris": "authoriz",
    "cancelled": "canceled",
    "catalogue": "catalog",
    "centre": "center",
    "favour": "favor",
    "fulfill": "fulfil",
    "https": "http",
    "judgement": "judgment",
    "labell": "label",
    "licence": "license",
    "offence": "offense",
    "organis": "organiz",
    "programme": "program",
    "recognis": "recogniz",
    "utilis": "utiliz",
    "whilst": "while",
    "wilful": "willful",
}
# These patterns apply to lower-case text. A line may begin with code comment markers.
LINE_START = r"(?m)^[ \t#*/;%!<>-]*+"
COPYRIGHT_LINE = r"(?:copyright[ \t:]*+(?:\(c\)|[©\d<\[{])|©|\(c\)[ \t]*+\d{4}).*"
LIST_NUMBER = r"\(?(?:\d{1,2}[.)]|[a-z]\)|[ivx]{2,4}\))(?=[ \t])"
# Strip these so "owner" matches "holder", "version 2" and "v. 2" match "2", and "a GPL" does not
# become "AGPL".
OPTIONAL_WORD = r"owner|holder|a\b(?<=\ba)|v(?<=\bv)(?:ersion|\.)?(?=\W*+\d)"
NOT_LETTER_OR_LINE_END = r"[^\p{L}\p{N}\n]+"
ALL_RIGHTS_RESERVED = "allrightsreserved"

MAX_BROADCAST_DIGESTS = 200_000


def normalize_lines(text: Column) -> Column:
    """Normalise text for licence matching, preserving line breaks."""
    stripped = regexp_replace(
        lower(text), f"{LINE_START}(?:{COPYRIGHT_LINE}|{LIST_NUMBER})", ""
    )
    normalized = reduce(
        lambda acc, pair: replace(acc, *map(lit, pair)),
        EQUIVALENT_SPELLINGS.items(),
        regexp_replace(stripped, OPTIONAL_WORD, ""),
    )
    return regexp_replace(normalized, NOT_LETTER_OR_LINE_END, "")


def _digest(lines: Column) -> Column:
    """Return the SHA-256 digest of normalised text, ignoring line breaks.

    "All rights reserved" is dropped as part of the copyright line, unless it is the entire text.
    """
    joined = replace(lines, lit("\n"))
    stripped = replace(joined, lit(ALL_RIGHTS_RESERVED))
    return sha2(
        when(joined == ALL_RIGHTS_RESERVED, ALL_RIGHTS_RESERVED).otherwise(stripped),
        256,
    )


def known_licenses(spark: SparkSession) -> DataFrame:
    """Return the built-in short licences, headers and notices as ``license_id`` and ``text``."""
    license_ids, texts = zip(*iter_known_texts())
    return spark.createDataFrame(pa.table({"license_id": license_ids, "text": texts}))


def read_licenses(spark: SparkSession, directory: str) -> DataFrame:
    """Read a catalogue from a directory of ``<license id>.txt`` files, like the SPDX licence list."""
    files = spark.read.text(directory, wholetext=True, pathGlobFilter="*.txt")
    file_name = url_decode(replace("_metadata.file_name", lit("+"), lit("%2B")))
    license_id = regexp_replace(file_name, r"\.txt$", "")
    return files.select(license_id.alias("license_id"), col("value").alias("text"))


def license_digests(catalogue: DataFrame) -> DataFrame:
    """Return distinct (license_id, digest) rows, skipping null ids and empty normalised texts."""
    normalized = catalogue.select(
        "license_id", normalize_lines(sanitize_text()).alias("lines")
    )
    valid_entries = normalized.filter(
        isnotnull("license_id") & col("lines").rlike("[^\n]")
    )
    return valid_entries.select(
        "license_id", _digest(col("lines")).alias("digest")
    ).distinct()


def known_digests(spark: SparkSession) -> DataFrame:
    """Return (license_id, digest) rows for the built-in texts and the long licences."""
    license_ids, digests = zip(*PUBLISHED_DIGESTS.items(), *TERMS_ONLY_DIGESTS.items())
    precomputed_digests = spark.createDataFrame(
        pa.table({"license_id": license_ids, "digest": digests})
    )
    return license_digests(known_licenses(spark)).unionByName(precomputed_digests)


def _compute_segment_digests(docs: DataFrame) -> DataFrame:
    """Return digests of each whole document (``entire`` is true) and of its paragraphs and lines."""
    normalized = docs.select("doc_id", normalize_lines(sanitize_text()).alias("lines"))
    segments = concat(array("lines"), split("lines", "\n\n"), split("lines", "\n"))
    # Use an outer explode: a plain explode adds a filter that would normalise the text twice.
    exploded = normalized.select("doc_id", posexplode_outer(array_distinct(segments)))
    is_whole_doc = (col("pos") == 0).alias("entire")
    return exploded.select("doc_id", is_whole_doc, _digest(col("col")).alias("digest"))


def scan_licenses(docs: DataFrame, catalogue: DataFrame | None = None) -> DataFrame:
    """Return one row per ``doc_id`` with the sorted ids of the ``licenses`` found and
    ``is_license_text``, which is true if the whole document matches a licence.

    Notices embedded in a licence text are not reported. ``catalogue`` replaces the built-in
    catalogue if given. Null and empty texts have no licences. Rows that share an id, including
    null, count as one document.
    """
    spark = docs.sparkSession
    catalogue_digests = stored(
        known_digests(spark) if catalogue is None else license_digests(catalogue)
    )
    if catalogue_digests.count() <= MAX_BROADCAST_DIGESTS:
        catalogue_digests = broadcast(catalogue_digests)
    joined = _compute_segment_digests(docs).join(catalogue_digests, "digest", "left")
    is_whole_doc = col("entire")
    license_id = col("license_id")
    whole_doc_licenses = collect_set(when(is_whole_doc, license_id))
    is_license_text = size(whole_doc_licenses) > 0
    licenses = when(is_license_text, whole_doc_licenses).otherwise(
        collect_set(license_id)
    )
    return (
        joined.filter(is_whole_doc | license_id.isNotNull())
        .groupBy("doc_id")
        .agg(
            array_sort(licenses).alias("licenses"),
            is_license_text.alias("is_license_text"),
        )
    )
