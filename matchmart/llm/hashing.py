"""Vectorised 64-bit hashing of byte spans and sliding windows, deterministic across machines."""

import numpy as np
import pyarrow as pa

from matchmart.llm.arrays import sizes_to_offsets, flatten_bytes, expand_ranges

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def mix(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """Apply the bijective SplitMix64 mixer to integers. Each seed gives an unrelated permutation."""
    mixed = values.astype(np.uint64)
    mixed += np.uint64((seed + 1) * int(GOLDEN_GAMMA) % 2**64)
    for shift, multiplier in zip((30, 27), MIX_MULTIPLIERS):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= multiplier
    mixed ^= mixed >> np.uint64(31)
    return mixed


def combine(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Combine two hash arrays element-wise. The result depends on argument order."""
    combined = first * GOLDEN_GAMMA
    combined ^= combined >> np.uint64(32)
    combined += second
    combined *= MIX_MULTIPLIERS[0]
    return combined


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of ``width`` consecutive hashes, in log2(width) steps."""
    return sliding_reduce(combine, hashes, width)


def sliding_reduce(reducer, values: np.ndarray, width: int) -> np.ndarray:
    """Reduce each sliding window of ``width`` values. ``reducer`` must allow overlapping inputs."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = reducer(values[:-step], values[step:])
        current_width += step
    return values


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash each span ``data[start:end]``, reading eight bytes at a time."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    chunks = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    lengths = ends - starts
    hashes = mix(chunks[starts] & LOW_BYTE_MASKS[np.minimum(lengths, 8)])

    long_spans = np.flatnonzero(lengths > 8)
    num_tail_chunks = (lengths[long_spans] - 1) // 8
    span_indices = np.repeat(long_spans, num_tail_chunks)
    offsets = 8 * expand_ranges(np.ones_like(num_tail_chunks), num_tail_chunks)
    tail_chunks = (
        chunks[starts[span_indices] + offsets]
        & LOW_BYTE_MASKS[np.minimum(lengths[span_indices] - offsets, 8)]
    )
    hashes[long_spans] += np.add.reduceat(
        mix(tail_chunks ^ mix(offsets)), sizes_to_offsets(num_tail_chunks)[:-1]
    )
    return combine(hashes, lengths.astype(np.uint64))


def string_hashes(strings: pa.Array) -> np.ndarray:
    data, offsets = flatten_bytes(strings)
    return span_hashes(data, offsets[:-1], offsets[1:])
