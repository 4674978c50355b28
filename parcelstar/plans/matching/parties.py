"""Entity resolution for owner names: assign one party ID to each person or organisation across spelling variants.

Two spellings match if they have the same name key, which normalizes case, accents, punctuation, whitespace,
'Surname, Given' order and legal forms. Different people can have similar names, so keys at edit distance 1 need more
evidence to be merged: they must share a ZIP code, and either first appear on the same property's title in different
records, or one must be limited to a single property and be much rarer than the other. Keys with different initials or
numbers, or that are co-owners on a title, are not linked.
"""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelstar.functions.columns import alias_columns, evaluate_once
from parcelstar.functions.text import abbreviate, tidy_name
from parcelstar.operators.components import with_component
from parcelstar.operators.joins import lookup_join
from parcelstar.operators.near_matches import find_one_edit_pairs
from parcelstar.operators.numbering import number_rows
from parcelstar.scratch import checkpointed

# Legal forms and their standard abbreviations.
LEGAL_FORMS = {
    "company": "co",
    "corporation": "corp",
    "incorporated": "inc",
    "limited": "ltd",
}

# Keywords that identify an organisation name.
ORGANISATION_WORDS = (
    *LEGAL_FORMS,
    *LEGAL_FORMS.values(),
    "llc",
    "llp",
    "lp",
    "trust",
    "holdings",
    "bank",
    "partners",
)

# A name seen on a single property is treated as a typo if a near match is at least this many times as frequent.
TYPO_FREQUENCY_RATIO = 3

_ORGANISATION_PATTERN = rf"\b({'|'.join(ORGANISATION_WORDS)})\b"

# Map accented Latin letters to their base letters using Unicode decomposition.
_BASE_LETTERS = {
    letter: decomposed[0]
    for letter in map(chr, [*range(0xC0, 0x250), *range(0x1E00, 0x1F00)])
    if letter.islower() and len(decomposed := unicodedata.normalize("NFD", letter)) > 1
}


def is_organisation(column_name: str) -> Column:
    """Check whether the lower-case name in the given column contains an organisation keyword."""
    return F.col(column_name).rlike(_ORGANISATION_PATTERN)


def normalize_name(name: Column | str) -> Column:
    """Return the normalized match key for a name, or NULL for a placeholder or a name without letters or digits."""
    unaccented = F.translate(
        tidy_name(name), "".join(_BASE_LETTERS), "".join(_BASE_LETTERS.values())
    )
    cleaned = F.replace(
        F.regexp_replace(unaccented, r"[\x{300}-\x{36F}.'’]", ""),
        F.lit("&"),
        F.lit(" and "),
    )
    given_name_first = evaluate_once(
        cleaned,
        lambda text: F.when(
            text.rlike(rf"{_ORGANISATION_PATTERN}|, *(jr|sr|ii|iii|iv)$"), text
        ).otherwise(F.regexp_replace(text, "^([^,]+),([^,]+)$", "$2 $1")),
    )
    words = F.trim(F.regexp_replace(given_name_first, r"[^\p{L}\p{M}\p{Nd}]+", " "))
    return evaluate_once(
        abbreviate(words, LEGAL_FORMS), lambda key: F.when(key != "", key)
    )


def resolve_parties(records: DataFrame) -> DataFrame:
    """Return one row per owner name spelling, with its party's ID, most frequent spelling and kind, and the match type.

    ``party_id`` starts at 1, in order of first appearance. ``matched_by`` is 'preferred' for the party's canonical name,
    'form' for another spelling with the same name key, and 'typo' otherwise.
    """
    exploded_names = records.select(
        "record_no",
        "zip_code",
        F.expr("nullif(property_id, '') AS property_id"),
        F.explode(F.array_distinct("owner.names")).alias("owner_name"),
    )
    name_counts = exploded_names.groupBy("owner_name", "zip_code", "property_id").agg(
        *alias_columns(records="count(*)", first_record_no="min(record_no)")
    )
    mentions = checkpointed(
        name_counts.withColumn("key", normalize_name("owner_name"))
    ).where("key IS NOT NULL")
    spellings = mentions.groupBy("owner_name", "key").agg(
        *alias_columns(
            record_count="sum(records)", first_record_no="min(first_record_no)"
        )
    )
    clustered = checkpointed(
        with_component(spellings, "key", checkpointed(_find_typo_links(mentions)))
    )
    parties = clustered.groupBy("component").agg(
        *alias_columns(
            best="min(struct(-record_count, -length(key), owner_name, key))",
            first_seen="min(first_record_no)",
            party_spellings="count(*)",
        )
    )
    matched_by = F.when(F.expr("owner_name = best.owner_name"), "preferred").when(
        F.expr("key = best.key"), "form"
    )
    return lookup_join(
        clustered,
        number_rows(parties, ["first_seen", "best"], "party_id"),
        ["component"],
    ).select(
        "owner_name",
        "party_id",
        *alias_columns(
            party_name="best.owner_name",
            party_kind=F.when(is_organisation("best.key"), "organisation").otherwise(
                "person"
            ),
            matched_by=matched_by.otherwise("typo"),
        ),
        "record_count",
        "party_spellings",
    )


def _find_typo_links(mentions: DataFrame) -> DataFrame:
    """Link each misspelled key only to its best match, so that a typo cannot merge two distinct parties."""
    key_stats = mentions.groupBy("key").agg(
        *alias_columns(
            records="sum(records)", is_stray="min(property_id) <=> max(property_id)"
        )
    )
    keys_by_zip = mentions.where("zip_code != ''").select("zip_code", "key").distinct()
    pairs = (
        find_one_edit_pairs(keys_by_zip, "key", within=["zip_code"])
        .select("key_a", "key_b")
        .distinct()
    )
    for side in "ab":
        side_stats = key_stats.selectExpr(
            f"key AS key_{side}",
            f"struct(records, length(key) AS size, key, is_stray) AS {side}",
        )
        pairs = lookup_join(pairs, side_stats, [f"key_{side}"])
    candidates = pairs.where(
        _extract_initials_and_numbers("key_a") == _extract_initials_and_numbers("key_b")
    ).selectExpr(
        "least(a, b).key AS rare",
        "greatest(a, b).key AS common",
        "greatest(a, b) AS weight",
        f"least(a, b).is_stray AND least(a, b).records * {TYPO_FREQUENCY_RATIO} <= greatest(a, b).records AS is_stray",
    )
    matches = _with_title_evidence(candidates, mentions).where(
        "NOT co_owners AND (take_turns OR is_stray)"
    )
    return matches.groupBy("rare").agg(F.max_by("common", "weight"))


def _extract_initials_and_numbers(key_column: str) -> Column:
    return F.regexp_extract_all(
        key_column, F.lit(r"(?<!\S)(?:\S|[js]r|i+|iv)(?!\S)|\d+"), 0
    )


def _with_title_evidence(candidates: DataFrame, mentions: DataFrame) -> DataFrame:
    """Flag key pairs that first appear on a property in the same record (``co_owners``) or different ones (``take_turns``)."""
    titles = (
        mentions.where("property_id IS NOT NULL")
        .groupBy("key", "property_id")
        .agg(F.min("first_record_no"))
    )
    with_rare_titles = candidates.join(
        titles.toDF("rare", "property_id", "rare_since"), "rare", "left"
    )
    with_both_titles = lookup_join(
        with_rare_titles,
        titles.toDF("common", "property_id", "common_since"),
        ["common", "property_id"],
    )
    return with_both_titles.groupBy(*candidates.columns).agg(
        *alias_columns(
            co_owners="count_if(rare_since = common_since) > 0",
            take_turns="count_if(rare_since != common_since) > 0",
        )
    )
