"""Broadcast helpers that avoid shuffling the large side of a join.

Adaptive query execution only detects a small side once both sides are being shuffled. These helpers
materialize and measure the small side first. It is broadcast if it is within the session's
``spark.sql.autoBroadcastJoinThreshold``; otherwise the join falls back to a shuffle.
"""

import re
from functools import cached_property
from itertools import count, pairwise

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    expr,
    octet_length,
    shiftright,
    struct,
    to_json,
)

from matchmart.functions.keys import quoted
from matchmart.operators.joins import join_null_safe
from matchmart.storage.scratch import materialize

BYTES_PER_ID = 8
SIZE_UNITS = ("", "k", "m", "g", "t", "p")
# The maximum number of blocks in an id set's summary, and of ranges in its filter.
MAX_BLOCKS, MAX_RANGES = 4096, 64


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the session's auto-broadcast threshold in bytes; negative if disabled."""
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    number, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", setting).groups()
    return int(number) * 1024 ** SIZE_UNITS.index(unit)


def fits_broadcast(materialized: DataFrame) -> bool:
    """Check whether the rows fit the broadcast threshold, conservatively sized as JSON text."""
    size_bytes = materialized.agg(F.sum(octet_length(to_json(struct("*"))))).first()[0]
    return (size_bytes or 0) <= get_broadcast_threshold(materialized.sparkSession)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Materialize ``df`` and add a broadcast hint if it fits the threshold."""
    materialized = materialize(df)
    return broadcast(materialized) if fits_broadcast(materialized) else materialized


class IdSet:
    """The distinct values of an integer column, including null, for filtering much larger tables.

    The set is computed lazily on first use.
    """

    def __init__(self, df: DataFrame, column: str):
        self.rows = df
        self.column = column

    def near(self) -> Column:
        """Build a pushdown predicate that covers all ids, using ranges split at the widest gaps."""
        blocks = sorted((low, high) for low, high, _ in self._blocks if low is not None)
        gap_order = sorted(
            range(1, len(blocks)), key=lambda i: blocks[i - 1][1] - blocks[i][0]
        )
        boundaries = sorted({0, *gap_order[: MAX_RANGES - 1], len(blocks)})
        predicates = [
            f"BETWEEN {blocks[start][0]} AND {blocks[end - 1][1]}"
            for start, end in pairwise(boundaries)
        ]
        predicates += ["IS NULL"] * (len(blocks) < len(self._blocks))
        return expr(
            " OR ".join(
                f"{quoted(self.column)} {predicate}" for predicate in predicates
            )
            or "false"
        )

    def pick(self, df: DataFrame) -> DataFrame:
        """Return the rows of ``df`` whose id is in the set, using a null-safe semi join."""
        size_bytes = BYTES_PER_ID * sum(id_count for _, _, id_count in self._blocks)
        ids = (
            broadcast(self._ids)
            if size_bytes <= get_broadcast_threshold(df.sparkSession)
            else self._ids
        )
        return join_null_safe(df.filter(self.near()), ids, [self.column], "left_semi")

    @cached_property
    def _ids(self) -> DataFrame:
        return materialize(self.rows.select(self.column).distinct())

    @cached_property
    def _blocks(self) -> list[Row]:
        """Min id, max id and id count per block, widening blocks until they fit ``MAX_BLOCKS``."""
        for shift_bits in count(step=4):
            grouped = self._ids.groupBy(
                shiftright(self.column, shift_bits).alias("block")
            )
            block_stats = grouped.agg(
                F.min(self.column), F.max(self.column), F.count("*")
            )
            blocks = (
                block_stats.orderBy("block")
                .limit(MAX_BLOCKS + 1)
                .drop("block")
                .collect()
            )
            if len(blocks) <= MAX_BLOCKS:
                return blocks
