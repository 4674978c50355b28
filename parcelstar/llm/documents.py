"""Build document keys and filter document rows by key."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parcelstar.operators.joins import MAX_BROADCAST_BYTES
from parcelstar.scratch import checkpointed

DOC_KEY_TYPE = "struct<doc_id: bigint, text_hash: bigint>"
_KEY_BYTES = 64


def doc_id() -> Column:
    return F.col("doc_id").cast("bigint").alias("doc_id")


def doc_text(column: str = "text") -> Column:
    """Cast a column to string and replace NULL with an empty string, keeping the column name."""
    return F.coalesce(F.col(column).cast("string"), F.lit("")).alias(column)


def doc_key() -> Column:
    """Build a non-NULL composite key of id and text hash, which distinguishes texts with missing or duplicate ids.

    Its type exactly matches that of a key read from a table, so a join preserves its partitioning for the next step.
    """
    return (
        F.struct(doc_id(), F.xxhash64(doc_text()).alias("text_hash"))
        .cast(DOC_KEY_TYPE)
        .alias("doc_key")
    )


def in_fold(n_folds: int, fold: int) -> Column:
    """Return whether the CRC-32 of the id string, modulo ``n_folds``, equals ``fold``. A NULL id is in no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def drop_documents(documents: DataFrame, keys: DataFrame) -> DataFrame:
    """Drop the rows whose ``doc_key`` is in ``keys``, preserving all columns.

    Eagerly counts the keys and broadcasts them if they are small enough, which avoids shuffling the texts.
    """
    keys = checkpointed(keys.select("doc_key"))
    join_hint = (
        "broadcast"
        if keys.count() * _KEY_BYTES <= MAX_BROADCAST_BYTES
        else "shuffle_hash"
    )
    return _join_on_doc_key(documents, keys, "anti", join_hint).select("row.*")


def select_distinct_documents(documents: DataFrame, keys: DataFrame) -> DataFrame:
    """Return one full row for each ``doc_key`` in ``keys``, using the non-text columns to break ties."""
    row_number = F.row_number().over(
        Window.partitionBy("doc_key").orderBy(
            F.to_json(F.col("row").dropFields("text"))
        )
    )
    return (
        _join_on_doc_key(documents, keys, "semi")
        .withColumn("copy", row_number)
        .where("copy = 1")
        .select("row.*")
    )


def _join_on_doc_key(
    documents: DataFrame, keys: DataFrame, how: str, join_hint: str = "shuffle_hash"
) -> DataFrame:
    """Join on ``doc_key``. The keys are far narrower than the rows, so a hash join is used to avoid sorting texts."""
    keyed_documents = documents.select(doc_key(), F.struct("*").alias("row"))
    return keyed_documents.join(keys.select("doc_key").hint(join_hint), "doc_key", how)
