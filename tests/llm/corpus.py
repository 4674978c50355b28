"""Small test corpora. All text is synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.building import make_df

SCHEMA = "doc_id bigint, text string, source string"

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = "doc_key row copy count unit position block epoch n_tokens n_lines kept host fingerprint score draw".split()

# Use small batches and many partitions so that runs, buckets and groups span their boundaries.
SMALL_BATCH_SETTINGS = {
    "spark.sql.execution.arrow.maxRecordsPerBatch": 7,
    "spark.sql.adaptive.coalescePartitions.enabled": False,
    "spark.parcelstar.maxGroupRows": 40,
}

_SYLLABLES = "ba co di fu ge ha ki lo mu ne pa ré si tü vo za".split()


def prose(seed: int, length: int = 60) -> str:
    """Generate sentences of synthetic words, with a few frequent words and many rare ones."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(_SYLLABLES, k=rng.choice([1, 2, 3, 3, 4])))
        for _ in range(length)
    ]
    return " ".join(
        word + rng.choices(["", ".", ".\n"], [20, 2, 1])[0] for word in words
    ).replace("\n ", "\n")


EDGE_CASE_ROWS = [
    (900, None, "a"),
    (901, "", None),
    (902, " \t\r\n\v\f", "a"),
    (903, "One", "b"),
    (904, " Two\N{NO-BREAK SPACE}in  É😀\0 \n\n", "b"),
    (905, "x" * 30_000, "b"),
    (906, prose(906, 12_000), "a"),
    (907, prose(907), "a"),
    (907, prose(907), "a"),
    (907, prose(908), "b"),
    (None, prose(909), None),
    (None, None, None),
    (-(2**63), prose(910), "a"),
]


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a three-partition DataFrame from (id, text[, source]) rows, with extra columns to test name collisions."""
    return (
        make_df(spark, SCHEMA, rows)
        .repartition(3)
        .withColumns(dict.fromkeys(CONFLICTING_COLUMN_NAMES, F.lit("extra")))
    )


def split_on_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows with NULLs last, matching ``collect_sorted``."""
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])
