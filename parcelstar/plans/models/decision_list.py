"""A decision list classifier (Yarowsky, ACL 1994) whose cost is independent of the number of labels.

Each rule maps a cell (a combination of feature values, such as a zoning code and a size band) to its most frequent
label. Each row is classified by its highest-confidence matching rule. Rules are stored in a DataFrame, learned from
label counts and applied with a join.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelstar.functions.columns import alias_columns
from parcelstar.operators.joins import broadcast_if_small, lookup_join
from parcelstar.operators.numbering import number_rows
from parcelstar.operators.salting import salted_lookup
from parcelstar.scratch import materialize_as_parquet

# Lower bound of the Wilson score interval (z = 2) for the proportion of a rule's examples that have its label.
_CONFIDENCE_LOWER_BOUND = (
    "(hits + 2 - 2 * sqrt(hits * (1 - hits / examples) + 1)) / (examples + 4)"
)


def predict_labels(
    df: DataFrame,
    row_id: str,
    label: Column,
    features: Sequence[Sequence[Column]],
    max_broadcast_rules: int = 1_000_000,
) -> DataFrame:
    """Train on rows with a non-NULL ``label`` and return ``row_id`` and ``prediction`` for all rows.

    Each feature is given at one or more granularities, from coarse to fine. Ties go to the greater label. The prediction
    is NULL only if no row has a label. ``max_broadcast_rules`` affects the join strategy but not the result.
    """
    cells = df.select(
        row_id,
        label.alias("label"),
        F.explode(F.array(*_cells(features))).alias("cell"),
    )
    label_counts = cells.groupBy("cell", "label").agg(
        *alias_columns(hits="count(label)", size="count(*)")
    )
    cell_stats = label_counts.groupBy("cell").agg(
        *alias_columns(
            top="max(struct(hits, label))", examples="sum(hits)", size="sum(size)"
        )
    )
    confidence = alias_columns(
        sureness=f"if(examples > 0, {_CONFIDENCE_LOWER_BOUND}, NULL)"
    )
    rules = materialize_as_parquet(
        cell_stats.select("*", "top.*").select("cell", "label", "size", *confidence)
    )
    # max() on a numeric rank uses hash aggregation with one entry per row; max() on a struct would sort all matches.
    ranked_rules = number_rows(rules, ["sureness", "label", "cell"], "rank")
    matches = _match_rules(
        cells.drop("label"),
        ranked_rules.select("cell", "rank", "size"),
        row_id,
        max_broadcast_rules,
    )
    best_matches = matches.groupBy(row_id).agg(*alias_columns(rank="max(rank)"))
    labels = broadcast_if_small(ranked_rules.selectExpr("rank", "label AS prediction"))
    return lookup_join(best_matches, labels, ["rank"]).select(row_id, "prediction")


def _match_rules(
    cells: DataFrame, rules: DataFrame, row_id: str, max_broadcast_rules: int
) -> DataFrame:
    """Join each cell to its rule's ``rank``. Common rules are broadcast so that only rare cells are shuffled."""
    n_rules, n_matches = rules.selectExpr("count(*)", "sum(size)").first()
    rare_threshold = (
        0 if n_rules <= max_broadcast_rules else n_matches // max_broadcast_rules
    )
    is_rare = F.col("size") <= rare_threshold
    common_rules = F.broadcast(rules.where(~is_rare).drop("size"))
    common_matches = cells.join(common_rules, "cell")
    if not rare_threshold:
        return common_matches
    rare_matches = salted_lookup(
        cells.join(common_rules, "cell", "anti"),
        rules.where(is_rare),
        ["cell"],
        "size",
        row_id,
    )
    return common_matches.unionByName(rare_matches)


def _cells(features: Sequence[Sequence[Column]]) -> list[Column]:
    """Return a hashed cell key for each feature combination.

    The combinations are the empty set, each feature alone at every granularity, each feature pair at the second
    granularity, and all features together at each of the first two granularities.
    """
    coarse, medium = (
        [grains[min(level, len(grains) - 1)] for grains in features]
        for level in range(2)
    )
    single_features = [[grain] for grains in features for grain in grains]
    feature_sets = [[], *single_features, *combinations(medium, 2), coarse, medium]
    return [
        F.xxhash64(F.lit(index), *feature_set)
        for index, feature_set in enumerate(feature_sets)
    ]
