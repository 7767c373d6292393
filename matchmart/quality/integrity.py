"""Check the mart for primary and foreign key violations that would drop or duplicate rows in joins."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnull, lit

from matchmart.functions.scoring import total
from matchmart.operators.joins import union_by_name, anti_join
from matchmart.storage.warehouse import Warehouse

# Each dimension's primary key, and the foreign keys that reference it.
PRIMARY_KEYS = {"team": "team_name", "game": "match_id", "person": "person_id"}
FOREIGN_KEYS = {
    ("game", "toss_winner"): "team",
    ("game", "match_winner"): "team",
    ("scorecard", "match_id"): "game",
    ("scorecard", "batting_team"): "team",
    ("points_table_season", "team_name"): "team",
    ("game_player", "team_name"): "team",
    ("game_player", "person_id"): "person",
}


def check_mart_integrity(warehouse: Warehouse) -> DataFrame:
    """Count ``failing_rows`` per table, column and ``rule``: not null, unique or foreign key.

    Each column is pre-aggregated to value counts, so only distinct values are compared.
    """
    tables = warehouse.tables()

    def count_by_value(table: str, column: str) -> DataFrame:
        return tables[table].read().groupBy(col(column).alias("value")).count()

    def build_result_columns(table: str, column: str, rule: str) -> list[Column]:
        labels = {"table_name": table, "column_name": column, "rule": rule}
        label_columns = [lit(value).alias(name) for name, value in labels.items()]
        return [*label_columns, total("count").alias("failing_rows")]

    is_null, results = isnull("value"), []
    key_rules = {"not null": is_null, "unique": ~is_null & (col("count") > 1)}
    key_counts = {
        table: count_by_value(table, column) for table, column in PRIMARY_KEYS.items()
    }
    for table, column in PRIMARY_KEYS.items():
        for rule, is_violation in key_rules.items():
            results.append(
                key_counts[table]
                .filter(is_violation)
                .agg(*build_result_columns(table, column, rule))
            )
    for (table, column), dimension in FOREIGN_KEYS.items():
        orphan_keys = anti_join(
            count_by_value(table, column).filter(~is_null),
            key_counts[dimension],
            ["value"],
        )
        results.append(
            orphan_keys.agg(*build_result_columns(table, column, f"in {dimension}"))
        )
    return union_by_name(*results)
