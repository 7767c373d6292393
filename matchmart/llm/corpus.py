"""Load a corpus folder of Parquet tables: ``documents``, ``pages``, ``labels``, ``benchmark``."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from matchmart.llm.bpe import BytePairCodec
from matchmart.llm.toxicity import ToxicityModel, train_toxicity

FOLDS = 5
TOKENIZER_FILE = "byte_bpe_50k.json"


def read_table(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table_name}.parquet")


def held_out() -> Column:
    """Return whether a document is in the 20% holdout set reserved for model evaluation."""
    return crc32(col("doc_id").cast("string")) % FOLDS == 0


def train_toxicity_model(spark: SparkSession, folder: str) -> ToxicityModel:
    """Train a toxicity model on the folder's labelled documents, excluding the holdout set."""
    train_labels = read_table(spark, folder, "labels").filter(~held_out())
    return train_toxicity(read_table(spark, folder, "documents"), train_labels)


def load_default_codec(tokenizer_folder: str | None = None) -> BytePairCodec:
    """Load the byte-level BPE codec from ``tokenizer_folder``, defaulting to $TOKENIZER_DIR."""
    folder = tokenizer_folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(f"set TOKENIZER_DIR to the folder that holds {TOKENIZER_FILE}")
    return BytePairCodec.from_file(f"{folder}/{TOKENIZER_FILE}")
