"""Word shingles and their SuperMinHash signatures.

See Ertl, "SuperMinHash - A New Minwise Hashing Algorithm for Jaccard Similarity Estimation" (2017).
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from matchmart.llm.arrays import sizes_to_offsets, parent_indices, run_start_mask
from matchmart.llm.hashing import combine, mix, window_hashes
from matchmart.llm.symbols import Words

EMPTY = np.iinfo(np.uint64).max
# The low bits of a random draw select the swap index; the rest form the value's fractional part.
SHUFFLE_BITS = 24


def build_shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return each text's distinct ``width``-word shingles, ASCII-lowercased, as sorted 64-bit hashes.

    A text shorter than ``width`` words produces one shingle. A text with no words produces none.
    """
    words = Words(pc.ascii_lower(texts))
    padding = np.arange(len(texts)) * width
    codes = np.insert(words.codes(), np.repeat(words.bounds[1:], width), 0)
    hashes = window_hashes(codes, width)
    word_counts = np.diff(words.bounds)
    shingle_counts = np.maximum(word_counts - width + 1, word_counts > 0)
    shingle_lists = (
        np.sort(hashes[i : i + n])
        for i, n in zip(words.bounds[:-1] + padding, shingle_counts)
    )
    return [shingles[run_start_mask(shingles)] for shingles in shingle_lists]


def compute_signatures(sets: list[np.ndarray], num_slots: int) -> np.ndarray:
    """Return a signature of ``num_slots`` values per set, for estimating Jaccard similarity.

    Each element generates its own permutation of the slots, with candidate value j + fraction for
    the j-th. Slot minima come from different elements more often than with independent hashes,
    which lowers the variance. Once all of a set's slots hold a value below j, no later candidate
    can be smaller, so its elements are skipped.
    """
    signatures = np.full((len(sets), num_slots), EMPTY)
    elements, set_idx = np.concatenate(sets), parent_indices(
        sizes_to_offsets(list(map(len, sets)))
    )

    def draw_candidates(step: int) -> tuple[np.ndarray, np.ndarray]:
        random_bits = mix(elements, seed=step)
        fraction, low_bits = np.divmod(random_bits, np.uint64(1 << SHUFFLE_BITS))
        swap_idx = step + (low_bits.view(np.int64) * (num_slots - step) >> SHUFFLE_BITS)
        return swap_idx, fraction + np.uint64(step << 64 - SHUFFLE_BITS)

    def update_signatures(slots: np.ndarray, values: np.ndarray) -> np.ndarray:
        np.minimum.at(signatures.ravel(), set_idx * num_slots + slots, values)
        return np.flatnonzero((signatures.max(axis=1) == EMPTY)[set_idx])

    # Large sets fill every slot in the first step, so their permutations are never materialized.
    swap_idx, values = draw_candidates(0)
    active = update_signatures(swap_idx, values)
    elements, set_idx, row_offsets = (
        elements[active],
        set_idx[active],
        np.arange(len(active)) * num_slots,
    )
    permutations = np.tile(
        np.arange(num_slots, dtype=np.min_scalar_type(num_slots)), len(active)
    )
    permutations[row_offsets + swap_idx[active]] = 0
    for step in range(1, num_slots):
        if not len(elements):
            break
        swap_idx, values = draw_candidates(step)
        slots = permutations[row_offsets + swap_idx]
        permutations[row_offsets + swap_idx] = permutations[row_offsets + step]
        active = update_signatures(slots, values)
        elements, set_idx, row_offsets = (
            elements[active],
            set_idx[active],
            row_offsets[active],
        )
    return signatures


def compute_band_keys(signatures: np.ndarray, rows_per_band: int) -> np.ndarray:
    """Return one LSH key per band of each signature, seeded by band index to keep bands distinct."""
    bands = signatures.reshape(len(signatures), -1, rows_per_band)
    keys = mix(np.arange(bands.shape[1])) + np.zeros(bands.shape[:2], np.uint64)
    for row in range(rows_per_band):
        keys = combine(keys, bands[:, :, row])
    return keys.view(np.int64)
