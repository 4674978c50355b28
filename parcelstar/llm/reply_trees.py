"""Extract conversations from reply trees by selecting the top-scoring root-to-leaf paths of each tree.

Paths are scored by pointer jumping: each self-join doubles the distance of every message's ancestor pointer and
accumulates scores, until the pointer passes the root. This gives each leaf its path length and total score in
O(log depth) joins. The selected paths are then reconstructed from the same pointers. The joins carry only ids and
numbers, and a message stops jumping once it reaches its root. Texts are shuffled once, at the end, to the partitions
that hold their paths.
"""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parcelstar.functions.columns import alias_columns
from parcelstar.operators.joins import broadcast_if_small, lookup_join
from parcelstar.operators.ordered_groups import OrderedGroups, row_number
from parcelstar.operators.ranking import top_n_per_group
from parcelstar.operators.salting import find_hot_keys, lookup_with_hot_keys
from parcelstar.scratch import materialize_as_parquet

_MESSAGE_KEY = ["tree_id", "message_id"]
_CONTENT_KEY = ["tree_id", "content"]
_BRANCH_COLUMNS = ["tree_id", "branch", "branch_score"]


class ReplyTrees(NamedTuple):
    """Reply trees, with their structure stored separately from the message texts.

    ``links`` has one row per ``tree_id`` and ``message_id``, with ``parent_id``, ``score`` and ``content``, a hash of
    the role and text. ``contents`` has at least one row per ``tree_id`` and ``content``, with ``role`` and ``text``. A
    NULL role or text becomes an empty string, and a NULL tree id is treated as a regular key.
    """

    links: DataFrame
    contents: DataFrame

    @classmethod
    def of_messages(cls, messages: DataFrame) -> ReplyTrees:
        """Build trees from rows with ``tree_id``, ``message_id``, ``parent_id``, ``role``, ``text`` and ``score``.

        NULL scores default to 0. Rows without a message id are dropped, and duplicate ids keep the highest-scoring row.
        """
        rows = _with_content_hash(
            messages.select(*_MESSAGE_KEY, "parent_id", "score", "role", "text")
        )
        rows = rows.where("message_id IS NOT NULL")
        links = rows.selectExpr(
            *_MESSAGE_KEY,
            "parent_id",
            "nvl(nanvl(double(score), 0D), 0D) AS score",
            "content",
        )
        deduplicated = top_n_per_group(
            links, _MESSAGE_KEY, [F.desc("score"), "parent_id", "content"], 1, "version"
        )
        return cls(
            deduplicated.drop("version"), rows.select(*_CONTENT_KEY, "role", "text")
        )

    @classmethod
    def of_turns(cls, turns: DataFrame) -> ReplyTrees:
        """Build trees from linear conversations (``conv_id``, ``turn``, ``role``, ``text``).

        Every row, including duplicates, becomes a message that replies to the previous one. NULL turns sort last, and
        ties are broken by role and then by text.
        """
        rows = _with_content_hash(
            turns.selectExpr(
                "conv_id AS tree_id", "turn IS NULL AS late", "turn", "role", "text"
            )
        )
        turn_key = ["tree_id", "turn", "role"]
        conflicts = (
            rows.groupBy(*turn_key)
            .agg(*alias_columns(contested="min(content) != max(content)"))
            .where("contested")
        )
        sort_keys = lookup_join(
            rows, broadcast_if_small(conflicts), turn_key
        ).selectExpr(
            *turn_key, "late", "content", "if(contested, text, '') AS tiebreak"
        )
        ordered = OrderedGroups.of(
            materialize_as_parquet(sort_keys),
            ["tree_id"],
            ["late", "turn", "role", "tiebreak"],
        )
        numbered = ordered.with_columns(message_id=row_number()).rows()
        links = numbered.select(
            *_MESSAGE_KEY,
            *alias_columns(parent_id="message_id - 1", score="0D"),
            "content",
        )
        return cls(links, rows.select(*_CONTENT_KEY, "role", "text"))


def select_top_branches(trees: ReplyTrees, branches: int = 1) -> DataFrame:
    """Return the turns of the top ``branches`` paths of each tree, partitioned by tree.

    The result has ``tree_id``, ``branch`` (1-based rank), ``branch_score``, ``turn`` (0-based), ``role`` and
    ``text``. Paths are ranked by mean message score; ties go to the longer path, then to the smaller leaf id. A message
    with a NULL or missing parent is a root. Messages in a cycle and their descendants are excluded.
    """
    nodes = materialize_as_parquet(trees.links)
    hot_trees = find_hot_keys(nodes.groupBy("tree_id").count(), ["tree_id"], "count")

    def join_on_pointer(
        rows: DataFrame, pointer_column: str, lookup: DataFrame, how: str = "left"
    ) -> DataFrame:
        """Join rows to the message referenced by ``pointer_column``. Only very large trees can contain hot keys."""
        join_keys = ["tree_id", pointer_column]
        hot_keys = (
            None
            if hot_trees is None
            else find_hot_keys(rows.groupBy(*join_keys).count(), join_keys, "count")
        )
        row_id = "branch" if "branch" in rows.columns else "message_id"
        return lookup_with_hot_keys(
            rows,
            lookup.withColumnRenamed("message_id", pointer_column),
            join_keys,
            hot_keys,
            row_id,
            how,
        )

    # Each row spans ``length`` messages from its own message towards the root; ``above`` is the next ancestor.
    parents = nodes.select(*_MESSAGE_KEY, F.col("message_id").alias("above"))
    linked = join_on_pointer(
        nodes.select(*_MESSAGE_KEY, "parent_id", "score"), "parent_id", parents
    )
    paths = materialize_as_parquet(
        linked.select(
            *_MESSAGE_KEY, "above", *alias_columns(length="1L", total="score")
        )
    )
    jump_tables = []
    resolved = [paths.where("above IS NULL")]
    # In a tree, every iteration resolves more messages to their root. If none resolve, the rest are in or below a cycle.
    while (
        not (unresolved := paths.where("above IS NOT NULL")).isEmpty()
        and not resolved[-1].isEmpty()
    ):
        next_hops = reduce(DataFrame.union, resolved, unresolved).toDF(
            *_MESSAGE_KEY, "next_above", "next_length", "next_total"
        )
        jump_columns = alias_columns(
            above="next_above",
            length="length + next_length",
            total="total + next_total",
        )
        paths = materialize_as_parquet(
            join_on_pointer(unresolved, "above", next_hops, "inner").select(
                *_MESSAGE_KEY, *jump_columns
            )
        )
        jump_tables.append(unresolved.drop("total"))
        resolved.append(paths.where("above IS NULL"))

    parent_keys = nodes.select(
        "tree_id", F.col("parent_id").alias("message_id")
    ).distinct()
    leaves = join_on_pointer(
        reduce(DataFrame.union, resolved), "message_id", parent_keys, "anti"
    )
    path_nodes = _rank(leaves, branches).select(
        *_BRANCH_COLUMNS, "message_id", (F.col("length") - 1).alias("turn")
    )
    for jump_table in reversed(jump_tables):
        ancestors = join_on_pointer(
            path_nodes, "message_id", jump_table, "inner"
        ).selectExpr(*_BRANCH_COLUMNS, "above", "turn - length")
        path_nodes = materialize_as_parquet(path_nodes.union(ancestors))
    turns = join_on_pointer(
        path_nodes, "message_id", nodes.select(*_MESSAGE_KEY, "content")
    ).drop("message_id")
    return _with_texts(turns, trees.contents, hot_trees)


def _with_content_hash(rows: DataFrame) -> DataFrame:
    filled = rows.withColumns(
        {name: F.expr(f"nvl(string({name}), '')") for name in ("role", "text")}
    )
    return filled.withColumn("content", F.xxhash64("role", "text"))


def _with_texts(
    turns: DataFrame, contents: DataFrame, hot_trees: DataFrame | None
) -> DataFrame:
    """Attach role and text by sorting each content row before the turns that reference it and forward-filling.

    Unlike a join on the message key, this keeps each path in one partition. To limit skew, the contents of hot trees
    are first filtered, across all tasks, to those on a selected path.
    """
    if hot_trees is not None:
        hot_contents, other_contents = (
            lookup_join(contents, hot_trees, ["tree_id"], how)
            for how in ("semi", "anti")
        )
        selected_keys = (
            lookup_join(turns, hot_trees, ["tree_id"], "semi")
            .select(*_CONTENT_KEY)
            .distinct()
        )
        contents = other_contents.unionByName(
            lookup_join(
                hot_contents.dropDuplicates(_CONTENT_KEY),
                selected_keys,
                _CONTENT_KEY,
                "semi",
            )
        )
    texts = contents.select(*_CONTENT_KEY, F.struct("role", "text").alias("said"))
    combined = turns.unionByName(texts, allowMissingColumns=True).repartition("tree_id")
    content_window = Window.partitionBy(*_CONTENT_KEY).orderBy(
        F.asc_nulls_first("branch")
    )
    message = F.first("said").over(
        content_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        combined.withColumn("said", message)
        .where("branch IS NOT NULL")
        .select(*_BRANCH_COLUMNS, "turn", "said.*")
    )


def _rank(leaves: DataFrame, branches: int) -> DataFrame:
    scored = leaves.withColumn("branch_score", F.col("total") / F.col("length"))
    return top_n_per_group(
        scored,
        ["tree_id"],
        [F.desc("branch_score"), F.desc("length"), "message_id"],
        branches,
        "branch",
    )
