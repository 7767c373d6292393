"""Queries that run each operator on a full corpus table. Long outputs are returned as digests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, length, sha2, size, when

from matchmart.llm.archive_reader import read_archives, resolve_revisits
from matchmart.llm.archive_writer import write_archives
from matchmart.llm.bpe import encode_documents
from matchmart.llm.corpus import (
    load_default_codec,
    held_out,
    read_table,
    train_toxicity_model,
)
from matchmart.llm.decontamination import find_benchmark_matches
from matchmart.llm.exact_dedup import find_exact_duplicates
from matchmart.llm.frames import stored
from matchmart.llm.html_extraction import (
    extract_main_text,
    fit_weights,
    label_marked_pages,
)
from matchmart.llm.licenses import scan_licenses
from matchmart.llm.near_dedup import SimilarityConfig, find_near_duplicates
from matchmart.llm.substring_dedup import remove_repeated_words
from matchmart.llm.suffix_array import remove_repeated_bytes
from matchmart.llm.toxicity import compute_toxicity_scores
from matchmart.storage.scratch import create_scratch_dir


def toxicity(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Score each document's toxicity using a model trained without the held-out labels."""
    scores = compute_toxicity_scores(
        read_table(spark, corpus_dir, "documents"),
        train_toxicity_model(spark, corpus_dir),
    )
    predicted = (col("score") >= 0.5).cast("int").alias("predicted")
    return scores.select("doc_id", held_out().alias("held_out"), "score", predicted)


def exact_dedup(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Map each document to the one retained from its group of exact duplicates."""
    return find_exact_duplicates(read_table(spark, corpus_dir, "documents"))


def decontamination(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return contaminated documents, with one row per document and leaked benchmark item."""
    docs, benchmark = (
        read_table(spark, corpus_dir, name) for name in ("documents", "benchmark")
    )
    return find_benchmark_matches(docs, benchmark)


def suffix_array_dedup(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Remove 400-byte substrings that occur more than once and summarize each document."""
    return remove_repeated_bytes(
        read_table(spark, corpus_dir, "documents"), min_length=400
    ).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def html_extraction(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Extract each page's main text using weights fitted on pages that mark up their article."""
    pages = read_table(spark, corpus_dir, "pages")
    return extract_main_text(pages, fit_weights(label_marked_pages(pages)))


def minhash_dedup(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Cluster documents using an 85% Jaccard similarity threshold on three-word shingles."""
    return find_near_duplicates(
        read_table(spark, corpus_dir, "documents"),
        SimilarityConfig(words=3, percent=85),
    )


def substring_dedup(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Remove 20-word sequences after their first occurrence and summarize each document."""
    deduplicated = remove_repeated_words(
        read_table(spark, corpus_dir, "documents"), window=20
    )
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", sha2("text", 256).alias("kept_sha256")
    )


def license_scan(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Scan each document for known licenses and notices."""
    return scan_licenses(read_table(spark, corpus_dir, "documents"))


def warc_round_trip(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Write all pages to WARC archives, read them back and return each record's metadata."""
    archive_dir = create_scratch_dir(spark)
    write_archives(
        read_table(spark, corpus_dir, "pages"), archive_dir, min_revisit_bytes=0
    )
    records = read_archives(spark, archive_dir).select(
        col("page_id").cast("long"),
        length("payload").cast("long").alias("payload_bytes"),
        *("payload_digest", "record_type", "record_id", "refers_to"),
    )
    resolved = resolve_revisits(
        stored(records), ["page_id", "payload_bytes", "payload_digest"]
    )
    return resolved.select(
        *(
            "page_id",
            "original.payload_bytes",
            "original.payload_digest",
            "record_type",
        ),
        when(col("record_type") == "revisit", col("original.page_id")).alias(
            "refers_to"
        ),
    )


def bpe_round_trip(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Encode each document with BPE and decode it again."""
    docs = read_table(spark, corpus_dir, "documents")
    return encode_documents(docs, load_default_codec(), decode=True).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )
