"""Five-stage pipeline that turns raw documents into training tokens.

Each stage takes a Spark session, the previous stage's output and the corpus directory, which also
contains ``labels`` and ``benchmark``. All stages except the last filter rows and preserve the
input schema. Null text is treated as empty, and empty input produces empty output. See each
operator's docstring for how it handles null ids, ties and duplicate rows.
"""

from pyspark.sql import DataFrame, SparkSession

from matchmart.llm.bpe import encode_documents
from matchmart.llm.corpus import load_default_codec, read_table, train_toxicity_model
from matchmart.llm.decontamination import drop_contaminated
from matchmart.llm.exact_dedup import drop_exact_duplicates
from matchmart.llm.frames import stored
from matchmart.llm.near_dedup import SimilarityConfig, drop_near_duplicates
from matchmart.llm.toxicity import drop_toxic


def toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the corpus labels."""
    return drop_toxic(docs, train_toxicity_model(spark, sf_dir))


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents on whitespace-normalized text, keeping the lowest id."""
    return drop_exact_duplicates(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest id in each near-duplicate cluster (80% overlap of five-word shingles)."""
    return drop_near_duplicates(docs, SimilarityConfig(words=5, percent=80))


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents contaminated with an item from the benchmark table."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def tokenization(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document and return its ``doc_id``, token ``ids`` and ``decoded`` text."""
    return encode_documents(docs, load_default_codec(), decode=True)


STAGES = [
    ("toxicity", toxicity),
    ("exact_dedup", exact_dedup),
    ("near_dedup", near_dedup),
    ("decontamination", decontamination),
    ("tokenization", tokenization),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus documents, materializing each stage's output to storage."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs
