"""Format conversations as training text, with the spans that the loss is computed on.

Each turn is serialized as ``<|role|>``, a newline, its text, ``</s>`` and a newline. Roles and texts are escaped by
inserting a backslash after the first character of any control string and after every backslash. This prevents turn
injection, in both this template and the common ``[INST]`` one, and lets ``parse_turns`` recover the input exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parcelstar.functions.columns import as_column, alias_columns, evaluate_once
from parcelstar.llm.reply_trees import ReplyTrees, select_top_branches

_ROLE_START = "<|"
_ROLE_END = "|>\n"
_TURN_END = "</s>\n"
_NEEDS_ESCAPE = r"\\|<(?=\||/?s>)|\|(?=>)|\[(?=/?INST\])"


def format_reply_trees(
    trees: ReplyTrees, n_branches: int = 1, trained_role: str = "assistant"
) -> DataFrame:
    """Format each top branch as one row. See ``select_top_branches`` and ``ReplyTrees`` for malformed row handling.

    Returns ``tree_id``, ``branch``, ``branch_score``, ``text`` and ``loss_spans``: the zero-based ``start`` and the
    ``length``, in UTF-8 bytes, of each ``trained_role`` message. An entire branch must fit in a single row.
    """
    branch_keys = ["tree_id", "branch"]
    header = F.concat(F.lit(_ROLE_START), escape("role"), F.lit(_ROLE_END))
    turns = select_top_branches(trees, n_branches).withColumns(
        {"header": header, "text": escape("text")}
    )
    running_window = (
        Window.partitionBy(*branch_keys)
        .orderBy("turn")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    bytes_after_header = F.octet_length("text") + len(_TURN_END)
    start = (
        F.sum(F.octet_length("header") + bytes_after_header).over(running_window)
        - bytes_after_header
    )
    text_span = F.struct(
        *alias_columns(start=start.cast("int"), length="octet_length(text)")
    )
    loss_span = F.when(F.col("role") == trained_role, text_span)
    formatted_turn = F.struct(
        "turn", F.concat("header", "text", F.lit(_TURN_END)).alias("text")
    )
    return (
        turns.select(
            *branch_keys,
            "branch_score",
            formatted_turn.alias("written"),
            loss_span.alias("span"),
        )
        .groupBy(*branch_keys)
        .agg(
            *alias_columns(
                branch_score="max(branch_score)",
                text="array_join(sort_array(collect_list(written)).text, '')",
                loss_spans="sort_array(collect_list(span))",
            )
        )
    )


def escape(text: Column | str) -> Column:
    return F.regexp_replace(text, _NEEDS_ESCAPE, r"$0\\")


def unescape(text: Column | str) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def parse_turns(text: Column | str) -> Column:
    """Parse a formatted conversation into the ``role`` and ``text`` of each turn."""

    def parse_turn(turn: Column) -> Column:
        role = F.substring_index(
            F.substr(turn, F.lit(len(_ROLE_START) + 1)), _ROLE_END, 1
        )
        return F.struct(
            *alias_columns(
                role=unescape(role),
                text=unescape(F.substring_index(turn, _ROLE_END, -1)),
            )
        )

    return F.transform(F.array_remove(F.split(text, _TURN_END), ""), parse_turn)


def extract_trained_texts(text: Column | str, loss_spans: Column | str) -> Column:
    """Extract the unescaped text of each loss span. Byte offsets avoid the scan that character offsets would need."""

    def extract_spans(data: Column) -> Column:
        return F.transform(
            loss_spans,
            lambda span: unescape(
                data.substr(span.start + 1, span.length).cast("string")
            ),
        )

    return evaluate_once(as_column(text).cast("binary"), extract_spans)
