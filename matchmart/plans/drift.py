"""Measure drift between the stored mart and its sources, as CDC never applies updates or deletes."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, lit, when

from matchmart.functions.scoring import total
from matchmart.models.dimensions import SOURCE_TS_COLUMN
from matchmart.operators.joins import union_by_name
from matchmart.plans.mart import Options, build_models
from matchmart.plans.run import Run
from matchmart.schemas import UPDATE_TS_COLUMN
from matchmart.storage.warehouse import MART_LAYER, RAW_LAYER, Warehouse


def _count_differences(existing: DataFrame, rebuilt: DataFrame) -> DataFrame:
    """Count row differences in both directions with one aggregation instead of two EXCEPT ALLs."""
    is_existing = col("is_kept")
    count_diff = col("kept") - col("rebuilt")
    tagged_dfs = existing.withColumn("is_kept", lit(True)), rebuilt.withColumn(
        "is_kept", lit(False)
    )
    return (
        union_by_name(*tagged_dfs)
        .groupBy(*existing.drop(SOURCE_TS_COLUMN, UPDATE_TS_COLUMN).columns)
        .agg(
            count_if(is_existing).alias("kept"), count_if(~is_existing).alias("rebuilt")
        )
        .agg(
            total("kept").alias("kept_rows"),
            total("rebuilt").alias("rebuilt_rows"),
            total(when(count_diff > 0, count_diff)).alias("only_kept"),
            total(when(count_diff < 0, -count_diff)).alias("only_rebuilt"),
        )
    )


def measure_drift(
    existing: Warehouse,
    options: Options = Options(),
    extracts: Mapping[str, DataFrame] | None = None,
) -> DataFrame:
    """Count the rows that a rebuild from the current sources would remove and add per mart table.

    The rebuild reads the raw tables, or ``extracts`` if given, and writes to a temporary
    warehouse. Timestamp columns are ignored, and duplicate rows are counted individually.
    """
    raw_dfs = extracts or {name: existing.tables()[name].read() for name in RAW_LAYER}
    rebuilt = Warehouse.temporary(existing.spark)
    rebuild_options = Options(
        options.renames, rename_scoresheets=options.rename_scoresheets
    )
    build_models(Run(rebuilt), rebuild_options, extracts=raw_dfs)

    def compare_table(name: str) -> DataFrame:
        dfs = (warehouse.tables()[name].read() for warehouse in (existing, rebuilt))
        return _count_differences(*dfs).select(lit(name).alias("table_name"), "*")

    return union_by_name(*map(compare_table, MART_LAYER))
