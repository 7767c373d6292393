"""A Bloom filter over 64-bit hashes, built with Spark and probed with NumPy.

Each key sets three bits in one 64-bit cell, so a probe is a single memory access.
"""

from functools import reduce

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or, expr, shiftrightunsigned

# The filter has 2**n cells, up to 16 MB. An undersized filter only raises the false positive rate.
MIN_CELL_BITS, MAX_CELL_BITS = 16, 21
# Offsets of the 6-bit fields in a key that select which bits to set.
BIT_FIELDS = (24, 30, 36)


def build_bloom_filter(df: DataFrame, key_col: str) -> np.ndarray:
    """Build a Bloom filter over the long column ``key_col`` and return its cells."""
    cell_bits = min(max(df.count().bit_length(), MIN_CELL_BITS), MAX_CELL_BITS)
    mask_expr = " | ".join(
        f"shiftleft(1L, int(({key_col} >>> {shift}) & 63))" for shift in BIT_FIELDS
    )
    by_cell = df.groupBy(shiftrightunsigned(key_col, 64 - cell_bits).alias("cell"))
    cell_masks = by_cell.agg(bit_or(expr(mask_expr)).alias("bits")).toArrow()
    cells = np.zeros(1 << cell_bits, np.uint64)
    cells[cell_masks["cell"].to_numpy()] = cell_masks["bits"].to_numpy().view(np.uint64)
    return cells


def may_contain(cells: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Return the indices of the keys that may be in the filter."""
    key_cells = cells[(keys >> np.uint64(65 - len(cells).bit_length())).view(np.int64)]
    probes = (
        key_cells >> ((keys >> np.uint64(shift)) & np.uint64(63))
        for shift in BIT_FIELDS
    )
    return np.flatnonzero(reduce(np.bitwise_and, probes) & np.uint64(1))
