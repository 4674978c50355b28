"""Handle placeholder values and normalize names and addresses for matching."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from parcelstar.functions.columns import as_column

UNKNOWN = "Unknown"
NOT_AVAILABLE = "Not available"

# Strings that represent a missing value in a record's field.
PLACEHOLDERS = ("", " ", UNKNOWN, NOT_AVAILABLE)

# Street types and their postal abbreviations.
STREET_TYPES = {
    "street": "st",
    "avenue": "ave",
    "road": "rd",
    "drive": "dr",
    "lane": "ln",
    "court": "ct",
}


def null_if_in(text: Column | str, null_values: tuple[str, ...]) -> Column:
    """Replace exact matches of ``null_values`` with NULL. Matching is case-sensitive and does not trim whitespace."""
    text = as_column(text)
    return F.when(~text.isin(*null_values), text)


def null_if_placeholder(text: Column | str) -> Column:
    """Replace placeholder values with NULL."""
    return null_if_in(text, PLACEHOLDERS)


def tidy_name(name: Column | str) -> Column:
    """Lowercase and trim a name and collapse repeated spaces. Return NULL if the result is empty or a placeholder."""
    normalized = F.trim(F.regexp_replace(F.lower(name), "  +", " "))
    return null_if_in(normalized, ("", UNKNOWN.lower(), NOT_AVAILABLE.lower()))


def normalize_names(names: Column | str) -> Column:
    """Normalize an array of names, dropping NULLs and duplicates."""
    return F.array_distinct(F.array_compact(F.transform(names, tidy_name)))


def abbreviate(text: Column, abbreviations: dict[str, str]) -> Column:
    """Replace whole space-separated words with their abbreviations."""
    lookup = F.map_from_arrays(
        F.lit(list(abbreviations)), F.lit(list(abbreviations.values()))
    )
    words = F.transform(
        F.split(text, " "),
        lambda word: F.coalesce(F.try_element_at(lookup, word), word),
    )
    return F.array_join(words, " ")


def address_key(address: Column | str) -> Column:
    """Build an address match key: lowercase, normalize to NFC, strip punctuation and abbreviate street types."""
    cleaned = F.regexp_replace(
        normalize_nfc(F.lower(address)), r"[^\p{L}\p{M}\p{Nd}]+", " "
    )
    return abbreviate(F.trim(cleaned), STREET_TYPES)


def normalize_nfc(text: Column) -> Column:
    """Normalize text to Unicode NFC. Spark has no built-in for this, so call its bundled ICU library."""
    normalized = F.reflect(
        F.lit("com.ibm.icu.text.Normalizer"), F.lit("compose"), text, F.lit(False)
    )
    return F.when(F.octet_length(text) > F.length(text), normalized).otherwise(text)
