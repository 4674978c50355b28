"""Find all pairs of strings at edit distance 1 without a cross join."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelstar.scratch import checkpointed


def find_one_edit_pairs(
    df: DataFrame, text_col: str, within: Sequence[str]
) -> DataFrame:
    """Return row pairs in the same group whose ``text_col`` differs by one inserted, deleted or replaced code point.

    ``df`` must have one row per group and text. Columns not in ``within`` are returned with the suffixes ``_a`` and
    ``_b``, where ``_a`` is the row whose text sorts first. Matching strings become equal after deleting at most one
    character from each (Bocek, Hunt and Stiller, 2007), so candidates come from a self-join on hashes of these
    deletion variants. The hashes spread even a very large group across partitions.
    """
    df = checkpointed(df.withColumn("_id", F.monotonically_increasing_id()))
    deletions = df.withColumn(
        "_cut", F.explode(F.sequence(F.lit(1), F.length(text_col) + 1))
    )
    # Deletions within a run of identical characters give the same variant, so keep only the last.
    # The position past the end represents the unmodified string.
    deletions = deletions.where(
        f"substr({text_col}, _cut, 1) != substr({text_col}, _cut + 1, 1) OR _cut > length({text_col})"
    )
    variants = deletions.select(
        "_id",
        F.xxhash64(*within, F.overlay(text_col, F.lit(""), "_cut", 1)).alias("_form"),
    )
    # Force a sort-merge join: Spark's size estimate ignores the explode and could trigger an oversized broadcast.
    candidates = variants.toDF("_id_a", "_form").join(
        variants.toDF("_id_b", "_form").hint("merge"), "_form"
    )
    pairs = candidates.where("_id_a != _id_b").select("_id_a", "_id_b").distinct()
    for side in "ab":
        pairs = pairs.join(
            df.toDF(*(f"{name}_{side}" for name in df.columns)), f"_id_{side}"
        )
    conditions = [f"{name}_a <=> {name}_b" for name in within]
    conditions += [
        f"{text_col}_a < {text_col}_b",
        f"levenshtein({text_col}_a, {text_col}_b, 1) = 1",
    ]
    paired_cols = [name for name in df.columns if name not in (*within, "_id")]
    return pairs.where(" AND ".join(conditions)).select(
        *(F.col(f"{name}_a").alias(name) for name in within),
        *(f"{name}_{side}" for name in paired_cols for side in "ab"),
    )
