"""Many-to-one joins that handle skewed join keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StructField

from parcelstar.scratch import checkpointed

MAX_BROADCAST_BYTES = 48 << 20


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``df`` to ``lookup_df`` using null-safe equality. ``lookup_df`` must be unique on ``join_keys``.

    No broadcast hint is applied; Spark decides from the lookup table's size. In a shuffle join, adaptive query
    execution (AQE) splits skewed partitions, but only if both sides come directly from a shuffle. A plain join to an
    aggregate on the same keys does not meet that requirement. A null-safe condition partitions by different
    expressions, so both sides are always shuffled.
    """
    aliases = {name: f"_table_{name}" for name in join_keys}
    condition = " AND ".join(
        f"`{name}` <=> `{alias}`" for name, alias in aliases.items()
    )
    return df.join(lookup_df.withColumnsRenamed(aliases), F.expr(condition), how).drop(
        *aliases.values()
    )


def right_lookup_join(
    df: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Return the null-safe right outer join of ``df`` and ``lookup_df``.

    A native right outer join can neither broadcast ``lookup_df`` nor split skewed partitions of ``df``. The union of
    an anti join and an inner join allows both.
    """
    unmatched_df = lookup_join(
        lookup_df, df.select(*join_keys).distinct(), join_keys, "anti"
    )
    return unmatched_df.unionByName(
        lookup_join(df, lookup_df, join_keys, "inner"), allowMissingColumns=True
    )


def broadcast_if_small(
    df: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Checkpoint ``df`` and add a broadcast hint if its estimated size is at most ``max_bytes``.

    Intended for join inputs that are usually small, such as invalid keys. Spark would otherwise learn the size only
    after starting to shuffle the other side. Measuring first avoids that shuffle if ``df`` is small and eliminates
    the join if it is empty. Larger inputs fall back to a regular join.
    """
    df = checkpointed(df)
    row_bytes_sql = " + ".join(_cell_size_sql(field) for field in df.schema)
    total_bytes = df.selectExpr(f"sum(bigint({row_bytes_sql}))").first()[0]
    if total_bytes is None:
        return df.limit(0)
    return F.broadcast(df) if total_bytes <= max_bytes else df


def prefilter_by_keys(
    df: DataFrame, batch_df: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Prefilter a large table at scan time to the rows whose ``join_keys`` appear in ``batch_df``.

    Uses a broadcast semi join on key hashes, so false positives are possible. Returns ``df`` unfiltered if there are
    too many hashes to broadcast.
    """
    key_hashes = checkpointed(
        batch_df.select(F.xxhash64(*join_keys).alias("_hash")).distinct()
    )
    if 8 * key_hashes.count() > MAX_BROADCAST_BYTES:
        return df
    return df.join(
        F.broadcast(key_hashes), F.xxhash64(*join_keys) == F.col("_hash"), "semi"
    )


def _cell_size_sql(field: StructField) -> str:
    if isinstance(field.dataType, NumericType):
        return "8"
    return f"8 + coalesce(octet_length(string(`{field.name}`)), 0)"
