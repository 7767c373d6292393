"""An exact similarity join on edit distance one that avoids a cross join.

Each string is expanded to itself and all of its single-character deletions: 'ROE' becomes
'ROE', 'OE', 'RE' and 'RO'. Strings that are one edit apart always share a variant, so an
equi-join finds every match. Strings that share a variant are at most two edits apart, so even
common names produce few distinct candidate pairs. See Bocek et al., "Fast Similarity Search in
Large Dictionaries" (2007).
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    explode,
    length,
    levenshtein,
    lit,
    sequence,
    substr,
    xxhash64,
)


def _explode_variants(df: DataFrame, text_col: str) -> DataFrame:
    position = col("_at")
    variant_hash = xxhash64(
        concat(F.left(text_col, position), substr(text_col, position + 2))
    )
    exploded_df = df.withColumn("_at", explode(sequence(lit(0), length(text_col))))
    return exploded_df.select(*df.columns, variant_hash.alias("_variant"))


def join_one_edit_apart(
    left: DataFrame,
    right: DataFrame,
    left_col: str,
    right_col: str,
    on: Sequence[str] = (),
) -> DataFrame:
    """Return distinct row pairs that match on ``on`` and whose strings are exactly one edit apart.

    An edit inserts, deletes or replaces one character. Apart from ``on``, the two sides must
    not share column names.
    """
    left_variants = _explode_variants(left, left_col)
    right_variants = _explode_variants(right, right_col)
    # Force a sort-merge join: the planner greatly underestimates the variants and could broadcast.
    candidates = left_variants.hint("merge").join(right_variants, [*on, "_variant"])
    return (
        candidates.filter(levenshtein(left_col, right_col, 1) == 1)
        .drop("_variant")
        .distinct()
    )
