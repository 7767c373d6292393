"""Text templates that replace numbers, names and units with typed placeholders (slots)."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from matchmart.llm.arrays import sizes_to_offsets, parent_indices
from matchmart.llm.hashing import combine, mix, window_hashes
from matchmart.llm.symbols import Terms

WORD, NUMBER, UNIT, NAME = range(4)

NUMBER_WORDS = (
    """zero one two three four five six seven eight nine ten eleven twelve thirteen
    fourteen fifteen sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy
    eighty ninety hundred thousand million billion dozen""".split()
)
# Units of length, mass, volume, time, money and physics, grouped by whether the plural adds "s".
COUNTABLE_UNITS = (
    """millimeter centimeter meter kilometer millimetre centimetre metre kilometre yard
    mile acre hectare milligram gram kilogram ton tonne ounce pound lb milliliter liter litre gallon
    quart pint cup second minute hour day week month year dollar cent euro rupee degree watt volt
    joule calorie""".split()
)
OTHER_UNITS = """mm cm m km inch inches foot feet ft mg g kg oz ml l sec min hr hrs mph kph yen usd
    eur percent celsius fahrenheit kw kwh hz kb mb gb""".split()
UNITS = [*COUNTABLE_UNITS, *(f"{unit}s" for unit in COUNTABLE_UNITS), *OTHER_UNITS]


def _classify_terms(terms: Terms) -> np.ndarray:
    """Classify each term regardless of context. Title-case terms other than numbers and units are names."""
    rules = (
        (pc.match_substring_regex(terms.folded, r"^\d"), NUMBER),
        (pc.is_in(terms.folded, pa.array(NUMBER_WORDS)), NUMBER),
        (pc.is_in(terms.folded, pa.array(UNITS)), UNIT),
        (pc.utf8_is_title(terms.written), NAME),
    )
    conditions = [mask.to_numpy(zero_copy_only=False) for mask, _ in rules]
    return np.select(conditions, [kind for _, kind in rules], WORD).astype(np.uint8)[
        terms.ids
    ]


class Templates:
    """A tokenized batch of texts, with case-folded term hashes in ``values`` and term types in ``kinds``."""

    def __init__(self, texts: pa.Array):
        terms = Terms(texts)
        self.bounds = terms.bounds
        self.text = parent_indices(terms.bounds)
        self.values = terms.codes()
        self.kinds = _classify_terms(terms)

    def _within_a_text(self, width: int) -> np.ndarray:
        end_text_idx = self.text[width - 1 :]
        return self.text[: len(end_text_idx)] == end_text_idx

    def literal_windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start position and hash of each window of ``width`` terms."""
        starts = np.flatnonzero(self._within_a_text(width))
        return starts, window_hashes(self.values, width)[starts]

    def _nearest_words(self, slot_idx: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pair each slot with the nearest literal word on each side within the same text."""
        word_idx = np.flatnonzero(self.kinds == WORD)
        following = np.searchsorted(word_idx, slot_idx)
        slot_idx = np.tile(slot_idx, 2)
        nearest = np.concatenate([following - 1, following])
        in_bounds = (nearest >= 0) & (nearest < len(word_idx))
        slot_idx = slot_idx[in_bounds]
        word_idx = word_idx[nearest[in_bounds]]
        in_same_text = self.text[slot_idx] == self.text[word_idx]
        return slot_idx[in_same_text], word_idx[in_same_text]

    def template_windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start position and hash of each window with a slot, hashing slots as placeholders.

        A slot-only window is hashed with the nearest literal word and its distance, once per side.
        Without that anchor it would match at every position in any numeric table.
        """
        is_slot = self.kinds != WORD
        cumulative_slots = sizes_to_offsets(is_slot)
        slot_counts = cumulative_slots[width:] - cumulative_slots[:-width]
        placeholders = mix(np.arange(NAME + 1))[self.kinds]
        hashes = window_hashes(np.where(is_slot, placeholders, self.values), width)
        starts = np.flatnonzero(self._within_a_text(width) & (slot_counts > 0))
        with_literals = starts[slot_counts[starts] < width]
        slot_only, anchor_idx = self._nearest_words(
            starts[slot_counts[starts] == width]
        )
        anchored = combine(
            hashes[slot_only],
            combine(self.values[anchor_idx], mix(slot_only - anchor_idx)),
        )
        return np.concatenate([with_literals, slot_only]), np.concatenate(
            [hashes[with_literals], anchored]
        )
