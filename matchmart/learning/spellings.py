"""Normalize player and club names to remove formatting differences between scorers."""

import unicodedata

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_remove,
    lit,
    nullif,
    regexp_replace,
    substring_index,
    translate,
    trim,
    upper,
)

from matchmart.functions.names import initials_form, replace_hyphens, without_marker

# Maps accented uppercase letters in Latin-1 and Latin Extended-A to their base letters.
BASE_LETTERS = {
    letter: unicodedata.normalize("NFD", letter)[0]
    for letter in map(chr, range(0xC0, 0x180))
    if letter.isupper() and not unicodedata.is_normalized("NFD", letter)
}


def plain(name: Column | str) -> Column:
    """Uppercase, collapse whitespace, and strip accents, dots, quotes and the substitute marker."""
    uppercased = upper(without_marker(name))
    unaccented = translate(
        uppercased, "".join(BASE_LETTERS), "".join(BASE_LETTERS.values())
    )
    return trim(regexp_replace(unaccented, r'[\s."]+', " "))


def letters(text: Column | str) -> Column:
    """Keep only letters and digits, returning null if there are none."""
    return nullif(regexp_replace(text, r"[^\p{L}\p{N}]+", ""), lit(""))


def surname(name: Column | str) -> Column:
    return substring_index(replace_hyphens(name), " ", -1)


def first_word(name: Column | str) -> Column:
    return substring_index(name, " ", 1)


def spelling_variants(name: Column | str, full_name: Column | str) -> Column:
    """Return the distinct spellings a scorer might use, given names normalized with ``plain``."""
    abbreviated = [
        initials_form(text) for text in (name, full_name, replace_hyphens(full_name))
    ]
    trimmed = [trim(spelling) for spelling in (name, full_name, *abbreviated)]
    return array_remove(array_distinct(array_compact(array(*trimmed))), "")


def club_key(team: Column | str) -> Column:
    return letters(plain(team))
