"""Row identity helpers: surrogate keys, fingerprints and timestamps."""

from collections.abc import Collection, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, lit

# Separator and null placeholder for surrogate keys. Changing either invalidates stored keys.
KEY_SEPARATOR = "-"
KEY_NULL_PLACEHOLDER = "_dbt_utils_surrogate_key_null_"
# Int-to-string lookup array for 0-99, constant-folded by the optimizer.
INT_STRING_LOOKUP_SQL = "cast(sequence(0, 99) AS array<string>)"


def quoted(identifier: str) -> str:
    """Backtick-quote an identifier for use in Spark SQL."""
    return "`" + identifier.replace("`", "``") + "`"


def filled(columns: Sequence[str]) -> Column:
    """Check that all columns are non-null. Unlike ``dropna``, this supports predicate pushdown."""
    return expr(" AND ".join(f"{quoted(name)} IS NOT NULL" for name in columns))


def surrogate_key(columns: Sequence[str], int_columns: Collection[str] = ()) -> Column:
    """Return the hex MD5 of the columns cast to strings, reproducible in any SQL engine.

    Casting numbers to strings costs more than the MD5 itself, so small values in ``int_columns``
    use a lookup array instead. This does not affect the resulting key.
    """

    def to_string_sql(name: str) -> str:
        lookup_sql = (
            f"get({INT_STRING_LOOKUP_SQL}, {quoted(name)}), "
            if name in int_columns
            else ""
        )
        return f"coalesce({lookup_sql}string({quoted(name)}), '{KEY_NULL_PLACEHOLDER}')"

    return expr(
        f"md5(concat_ws('{KEY_SEPARATOR}', {', '.join(map(to_string_sql, columns))}))"
    )


def row_key(df: DataFrame) -> Column:
    """Return the ``surrogate_key`` over all columns of the DataFrame."""
    return surrogate_key(
        df.columns, [name for name, dtype in df.dtypes if dtype == "int"]
    )


def fingerprint(columns: Sequence[str]) -> list[Column]:
    """Hash the columns into two longs (128 bits, the same size as a surrogate key).

    Much cheaper to compute and shuffle than a surrogate key. Spark's hash skips nulls, so the
    null flags are hashed too; otherwise (null, 'a') would collide with ('a', null).
    """
    hash_args = "".join(f", {name}, isnull({name})" for name in map(quoted, columns))
    return [
        expr(f"xxhash64({seed}{hash_args})").alias(f"_fingerprint{seed}")
        for seed in (1, 2)
    ]


def wall_clock(time: datetime | None) -> Column:
    """Return a ``timestamp_ntz`` literal, independent of the session and system time zones."""
    return lit(time and time.isoformat(sep=" ")).cast("timestamp_ntz")
