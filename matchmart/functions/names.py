"""Parsing, normalization and match keys for person and club names."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    btrim,
    concat,
    contains,
    lit,
    regexp_replace,
    replace,
    split,
    substring_index,
    transform,
    translate,
    trim,
    upper,
    when,
)

# Scorers add this to the name of a substitute fielder.
SUBSTITUTE_MARKER = "(sub)"
# Maximum number of words in a full name used to build initials.
INITIAL_WORDS = 9
# For stringified lists like "['A,', 'B']": the delimiter and the characters removed from each item.
LIST_SEPARATOR = "',"
LIST_PUNCTUATION = "',[-]"


def match_key(text: Column | str) -> Column:
    """Trim and uppercase text for matching. Accents and inner spaces are preserved."""
    return upper(trim(text))


def without_marker(name: Column | str) -> Column:
    """Strip the substitute marker: 'J Roe (sub)' -> 'J Roe'."""
    return trim(replace(name, lit(SUBSTITUTE_MARKER)))


def replace_hyphens(name: Column | str) -> Column:
    """Replace hyphens with spaces: 'Jon Roe-Day' -> 'Jon Roe Day'."""
    return replace(name, lit("-"), lit(" "))


def after_last_space(name: Column | str) -> Column:
    """Return the surname from a scoresheet name, or '' for a single-word name."""
    return when(~contains(name, lit(" ")), "").otherwise(substring_index(name, " ", -1))


def _strip_quotes(word: Column) -> Column:
    return btrim(word, lit('"'))


def last_word(full_name: Column | str) -> Column:
    """Return the last word of a full name, stripping any quotes around a nickname."""
    return _strip_quotes(substring_index(full_name, " ", -1))


def initials_form(full_name: Column | str) -> Column:
    """Abbreviate a full name to scoresheet format: 'Jon Paul Roe' -> 'JP Roe', 'Jon' -> ' Jon'."""
    words = F.slice(split(full_name, " "), 1, INITIAL_WORDS)
    initials = array_join(
        transform(words, lambda word: _strip_quotes(word).substr(1, 1)), ""
    )
    given_initials = regexp_replace(initials, r"(?s).\z", "")
    return concat(given_initials, lit(" "), last_word(full_name))


def name_match_keys(name: Column | str, full_name: Column | str) -> Column:
    """Return an array of match keys for a person's common name, full name and initials form."""
    return array(*map(match_key, (name, full_name, initials_form(full_name))))


def list_items(text: Column | str) -> Column:
    """Parse a stringified list into an array. Hyphens are removed along with brackets and quotes."""
    items = split(text, LIST_SEPARATOR)
    return transform(items, lambda item: trim(translate(item, LIST_PUNCTUATION, "")))
