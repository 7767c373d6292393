"""Helpers for building small synthetic test corpora."""

from collections.abc import Iterable
from random import Random

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import connect_duckdb, create_df_from_tuples

# Column names that the operators use internally, plus two that require quoting.
CONFLICTING_COLUMN_NAMES = """digest winner rank listed score key keep_id doc packed chunk spans start node
    component bucket item label toxic ids lines license_id payload content original a.b `""".split()


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return create_df_from_tuples(spark, "doc_id long, text string", rows)


def pages(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return create_df_from_tuples(spark, "page_id long, url string, html string", rows)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(lit(name).alias(name) for name in CONFLICTING_COLUMN_NAMES))


def generate_words(seed: int, count: int, vocabulary: int = 5000) -> list[str]:
    """Generate `count` random words, deterministically for a given seed."""
    random = Random(seed)
    digits_to_letters = str.maketrans("0123456789", "aébcdofghü")
    return [
        f"w{random.randrange(vocabulary)}".translate(digits_to_letters)
        for _ in range(count)
    ]


def text(*parts: list[str]) -> str:
    return " ".join(word for part in parts for word in part)


def apply_random_edits(words: list[str], seed: int, num_edits: int) -> list[str]:
    replacements = dict(
        zip(
            Random(seed).sample(range(len(words)), num_edits),
            generate_words(seed, num_edits, 10**9),
        )
    )
    return [replacements.get(index, word) for index, word in enumerate(words)]


def generate_corpus_with_duplicates(seed: int) -> list[tuple[int, str | None]]:
    """Generate exact and near duplicates, shared and nested passages, periodic and blank texts."""
    random = Random(seed)
    base_words = generate_words(seed, 150)
    passage = generate_words(seed + 1, 90)
    texts = [
        None,
        "",
        " \t\n",
        "one",
        "a" * 3000,
        "ab " * 3000,
        text(generate_words(seed + 2, 7) * 40),
    ]
    texts += [text(base_words)] * 30 + [
        text(apply_random_edits(base_words, n, random.randint(1, 4))) for n in range(30)
    ]
    for doc_seed in range(100, 140):
        start = random.randint(0, 30)
        end = random.randint(40, 90)
        texts.append(
            text(
                generate_words(doc_seed, start),
                passage[start:end],
                generate_words(-doc_seed, 90 - end),
            )
        )
    texts += [
        text(generate_words(doc_seed, 300, vocabulary=2)) for doc_seed in range(5)
    ]
    texts += [
        "\n\t".join(base_words),
        text(
            generate_words(seed + 3, 80),
            generate_words(seed + 4, 9),
            generate_words(seed + 3, 80),
        ),
    ]
    return list(zip(random.sample(range(-500, 500), len(texts)), texts))


def read_table_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    table = pq.read_table(f"{data_dir}/{table_name}.parquet", columns=list(columns))
    return list(zip(*table.to_pydict().values()))


def fetch_sql_rows(data_dir: str, query: str) -> list[tuple]:
    return connect_duckdb(data_dir).sql(query).fetchall()
