"""Tokenizers that flatten a batch of texts into one sequence of symbols: bytes, words or terms."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from matchmart.llm.arrays import (
    binary_array,
    sizes_to_offsets,
    flatten_bytes,
    expand_ranges,
)
from matchmart.llm.hashing import span_hashes, string_hashes

# UTF-8 prefixes of non-ASCII punctuation and symbols, mapped to the character's length in bytes:
# Latin-1 symbols, U+2000 to U+2FFF, CJK punctuation and emoji.
UTF8_SYMBOL_PREFIXES = {b"\xc2": 2, b"\xe2": 3, b"\xe3\x80": 3, b"\xf0\x9f": 4}


def _between(data: np.ndarray, low: str, high: str) -> np.ndarray:
    return (data >= ord(low)) & (data <= ord(high))


def _runs(mask: np.ndarray, split_points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end offsets of runs of true values, split at ``split_points``."""
    before = np.append(False, mask)
    after = np.append(mask, False)
    is_boundary = before != after
    is_boundary[split_points] = True
    return np.flatnonzero(is_boundary & after), np.flatnonzero(is_boundary & before)


def _extract_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    view = memoryview(data)
    return pa.array(
        (view[start:end].tobytes() for start, end in zip(starts, ends)), pa.binary()
    )


class Bytes:
    """Texts tokenized into UTF-8 bytes."""

    TYPICAL_BYTES = 1

    def __init__(self, texts: pa.Array):
        self.data, self.bounds = flatten_bytes(texts)

    def codes(self) -> np.ndarray:
        """Return an integer code for each symbol, consistent across batches."""
        return self.data

    def excerpts(self, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
        """Return the text of each symbol range. Ranges must be non-empty."""
        return _extract_spans(self.data, starts, ends)


class Words:
    """Texts tokenized on ASCII whitespace, with the same interface as ``Bytes``."""

    TYPICAL_BYTES = 6

    def __init__(self, texts: pa.Array):
        self.data, text_bounds = flatten_bytes(texts)
        self._inside = (self.data != ord(" ")) & ~_between(self.data, "\t", "\r")
        self.starts, self.ends = _runs(self._inside, text_bounds)
        self.bounds = np.searchsorted(self.starts, text_bounds)

    def codes(self) -> np.ndarray:
        return span_hashes(self.data, self.starts, self.ends)

    def excerpts(self, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
        return _extract_spans(self.data, self.starts[starts], self.ends[ends - 1])

    def strings(self) -> pa.Array:
        return binary_array(
            self.data[self._inside], sizes_to_offsets(self.ends - self.starts)
        )


def _letter_mask(data: np.ndarray) -> np.ndarray:
    is_letter = _between(data | 0x20, "a", "z") | (data >= 0x80)
    lead_byte_idx = np.flatnonzero(data >= 0xC2)
    for prefix, length in UTF8_SYMBOL_PREFIXES.items():
        symbol_starts = lead_byte_idx
        for offset, byte in enumerate(prefix):
            symbol_starts = symbol_starts[data[symbol_starts + offset] == byte]
        is_letter[expand_ranges(symbol_starts, np.full(len(symbol_starts), length))] = (
            False
        )
    return is_letter


def _digit_mask(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return a mask of digits, including periods and commas between two digits in the same text."""
    is_digit = _between(data, "0", "9")
    separator_idx = np.flatnonzero((data == ord(".")) | (data == ord(",")))
    separator_idx = separator_idx[
        ~np.isin(separator_idx, bounds) & ~np.isin(separator_idx + 1, bounds)
    ]
    is_digit[separator_idx] = is_digit[separator_idx - 1] & is_digit[separator_idx + 1]
    return is_digit


class Terms:
    """Valid UTF-8 texts tokenized into alphabetic and numeric terms, with punctuation dropped.

    Term i is ``written[ids[i]]``. Its case-folded, NFKC-normalized form is ``folded[ids[i]]``.
    """

    def __init__(self, texts: pa.Array):
        data, text_bounds = flatten_bytes(texts)
        is_digit = _digit_mask(data, text_bounds)
        term_mask = is_digit | _letter_mask(data)
        starts, ends = _runs(
            term_mask, np.append(text_bounds, np.flatnonzero(np.diff(is_digit)) + 1)
        )
        encoded = binary_array(
            data[term_mask], sizes_to_offsets(ends - starts)
        ).dictionary_encode()

        self.bounds = np.searchsorted(starts, text_bounds)
        self.ids = encoded.indices.to_numpy()
        self.written = encoded.dictionary.cast(pa.string())
        normalized = pc.utf8_lower(
            pc.utf8_upper(pc.utf8_normalize(self.written, "NFKC"))
        )
        self.folded = pc.replace_substring(normalized, "ß", "ss")

    def codes(self) -> np.ndarray:
        return string_hashes(self.folded)[self.ids]
