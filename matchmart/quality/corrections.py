"""Resolve corrected deliveries to their latest version. CDC stores each correction as a new row."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    dense_rank,
    expr,
    row_number,
)

from matchmart.functions.keys import filled, quoted
from matchmart.operators.skew import aggregate_colocated
from matchmart.schemas import (
    BALL_SCHEMA,
    BALL_POSITION_COLUMNS,
    DELIVERY_SCHEMA,
    UPDATE_TS_COLUMN,
)

VALUE_COLUMNS = [
    name for name in BALL_SCHEMA.names if name not in BALL_POSITION_COLUMNS
]
AGE_EXPR = f"timestamp_ntz'1970-01-01' - {UPDATE_TS_COLUMN}"
# Maximum rows sorted per task. With few shuffle partitions, map tasks need not buffer their output.
MAX_SORTED_ROWS = 4_000_000


def _latest(deliveries: DataFrame) -> DataFrame:
    # Structs compare field by field: the latest row sorts first, and the isnull flags sort nulls last.
    tiebreakers = ", ".join(
        f"isnull({name}), {name}" for name in map(quoted, VALUE_COLUMNS)
    )
    return (
        deliveries.groupBy(*BALL_SCHEMA.names)
        .agg(F.max(UPDATE_TS_COLUMN).alias(UPDATE_TS_COLUMN))
        .groupBy(*BALL_POSITION_COLUMNS)
        .agg(
            expr(f"min(struct({AGE_EXPR}, {tiebreakers}, {UPDATE_TS_COLUMN}))").alias(
                "latest"
            ),
            count("*").alias("versions"),
        )
        .select(*BALL_POSITION_COLUMNS, "latest.*", "versions")
        .select(*DELIVERY_SCHEMA.names, "versions")
    )


def _get_latest_by_sort(deliveries: DataFrame) -> DataFrame:
    """Compute ``_latest`` with a single sort, so a task buffers each row once, not three times."""
    ball_window = Window.partitionBy(*BALL_POSITION_COLUMNS).orderBy(
        *map(asc_nulls_last, VALUE_COLUMNS)
    )
    duplicates_window = ball_window.rangeBetween(Window.currentRow, Window.currentRow)
    unbounded_window = ball_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    ranked_df = deliveries.select(
        *BALL_SCHEMA.names,
        F.max(UPDATE_TS_COLUMN).over(duplicates_window).alias(UPDATE_TS_COLUMN),
        dense_rank().over(ball_window).alias("_version"),
        row_number().over(ball_window).alias("_row"),
    )
    ball_aggregates = {
        "versions": F.max("_version").over(unbounded_window).cast("long"),
        "_latest": expr(f"min_by(_row, struct({AGE_EXPR}, _row))").over(
            unbounded_window
        ),
    }
    latest_df = ranked_df.withColumns(ball_aggregates).filter(
        col("_row") == col("_latest")
    )
    return latest_df.select(*DELIVERY_SCHEMA.names, "versions")


def get_latest_versions(deliveries: DataFrame) -> DataFrame:
    """Return the latest row for each ball, with its number of distinct ``versions``.

    Timestamp ties are broken by column values, so the result is deterministic.
    """
    keyed_deliveries = deliveries.filter(filled(BALL_POSITION_COLUMNS))
    return aggregate_colocated(
        keyed_deliveries,
        "match_id",
        _get_latest_by_sort,
        max_task_rows=MAX_SORTED_ROWS,
        reduce_hot=_latest,
    )
