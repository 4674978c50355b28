"""Tests for reply tree branch selection and chat template round trips. All chat turns are synthetic."""

import random
import re

from pyspark.sql import functions as F

from parcelstar.llm.chat_format import (
    format_reply_trees,
    extract_trained_texts,
    parse_turns,
)
from parcelstar.llm.reply_trees import ReplyTrees, select_top_branches
from tests.building import make_df, collect_sorted, settings

MESSAGE_SCHEMA = "tree_id bigint, message_id bigint, parent_id bigint, role string, text string, score double"
TURN_SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def test_top_branches_match_leaf_to_root_traversal(spark):
    rng, rows, expected = random.Random(1), [], []
    parent_selectors = [
        lambda n: n - 1,
        lambda n: 0,
        rng.randrange,
        lambda n: max(n - rng.randrange(1, 4), 0),
    ]
    for tree_id, select_parent in enumerate(parent_selectors):
        parents, scores = [None, *map(select_parent, range(1, 21))], [
            float(rng.randrange(3)) for _ in range(21)
        ]
        rows += [(tree_id, n, parents[n], "user", str(n), scores[n]) for n in range(21)]
        paths = [[leaf] for leaf in range(21) if leaf not in parents]
        for path in paths:
            while parents[path[0]] is not None:
                path.insert(0, parents[path[0]])
        paths.sort(
            key=lambda path: (
                -sum(scores[n] for n in path) / len(path),
                -len(path),
                path[-1],
            )
        )
        for rank, path in enumerate(paths[:3], 1):
            expected += [(tree_id, rank, turn, str(n)) for turn, n in enumerate(path)]
    with settings(spark, {"spark.parcelstar.maxGroupRows": 15}):
        input_df = make_df(spark, MESSAGE_SCHEMA, rows).withColumns(
            dict.fromkeys(["above", "content"], F.lit("extra"))
        )
        branches_df = select_top_branches(ReplyTrees.of_messages(input_df), branches=3)
    assert collect_sorted(branches_df, "tree_id", "branch", "turn", "text") == expected


def test_handles_orphans_cycles_nulls_and_duplicates(spark):
    rows = [
        (None, 1, 99, None, None, None),
        (None, 2, 1, "assistant", "worse", 1.0),
        (None, 2, 1, "assistant", "better", 4.0),
        (None, 2, 1, "assistant", "better", 4.0),
        (None, None, 2, "user", "no id", 9.0),
        (7, 1, 2, "user", "cycle", 0.0),
        (7, 2, 1, "user", "cycle", 0.0),
        (7, 3, 2, "user", "below the cycle", 0.0),
        (8, 1, 1, "user", "its own parent", 0.0),
    ]
    formatted_df = format_reply_trees(
        ReplyTrees.of_messages(make_df(spark, MESSAGE_SCHEMA, rows))
    )
    assert collect_sorted(formatted_df) == [
        (None, 1, 2.0, "<||>\n</s>\n<|assistant|>\nbetter</s>\n", [(24, 6)])
    ]
    assert format_reply_trees(
        ReplyTrees.of_messages(make_df(spark, MESSAGE_SCHEMA, []))
    ).isEmpty()


def test_template_round_trips_text_and_prevents_turn_injection(spark):
    rng = random.Random(2)
    fragments = ["</s>", "<s>", "<|", "|>", "[INST]", "[/INST]", *"\\<|>\n 😀$a"]

    def make_adversarial_text():
        return "".join(rng.choices(fragments, k=rng.randrange(7)))

    chats = [
        [
            (
                rng.choice(["assistant", make_adversarial_text()]),
                make_adversarial_text(),
            )
            for _ in range(n % 4 + 1)
        ]
        for n in range(500)
    ]
    chats.append([("assistant", "long " * 100_000)])
    rows = [
        (conv_id, turn_index, *turn)
        for conv_id, chat in enumerate(chats)
        for turn_index, turn in enumerate(chat)
    ]
    formatted_df = format_reply_trees(
        ReplyTrees.of_turns(make_df(spark, TURN_SCHEMA, rows))
    )
    actual = collect_sorted(
        formatted_df,
        "tree_id",
        "text",
        parse_turns("text"),
        extract_trained_texts("text", "loss_spans"),
    )
    for (_, text, turns, trained_texts), chat in zip(actual, chats, strict=True):
        assert turns == chat and trained_texts == [
            content for role, content in chat if role == "assistant"
        ]
        assert (
            text.count("</s>") == len(chat)
            and "[INST]" not in text
            and "<s>" not in text
        )


def test_linear_turns_keep_ties_and_sort_nulls_last(spark):
    rows = [
        (1, None, "user", "d"),
        *[(1, 5, "user", "c")] * 2,
        (1, 5, "assistant", None),
        (1, -1, None, "a"),
    ]
    rows += [(None, None, "user", text) for text in "zxwy"]
    with settings(spark, {"spark.parcelstar.maxGroupRows": 4}):
        branches_df = select_top_branches(
            ReplyTrees.of_turns(make_df(spark, TURN_SCHEMA, rows))
        )
    expected = {1: ["a", "", "c", "c", "d"], None: "wxyz"}
    assert collect_sorted(branches_df, "tree_id", "turn", "text") == [
        (tree_id, *turn)
        for tree_id, texts in expected.items()
        for turn in enumerate(texts)
    ]


def test_message_text_is_shuffled_once(spark, capsys):
    input_df = make_df(spark, MESSAGE_SCHEMA, [(1, 1, None, "user", "hello", 0.0)])
    format_reply_trees(ReplyTrees.of_messages(input_df)).explain("formatted")
    exchange_inputs = re.findall(r"\) Exchange\nInput (.*)", capsys.readouterr().out)
    assert (
        sum(
            bool(re.search("(text|said|written|buf)#", columns))
            for columns in exchange_inputs
        )
        == 1
    )
