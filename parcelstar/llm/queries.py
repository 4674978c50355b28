"""Queries that run the corpus operators with production settings on the tables in a data directory."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelstar.functions.columns import alias_columns
from parcelstar.llm import context_tree, host_rules, line_dedup, token_store
from parcelstar.llm.chat_format import (
    format_reply_trees,
    extract_trained_texts,
    parse_turns,
)
from parcelstar.llm.decontamination import flag_contaminated
from parcelstar.llm.documents import in_fold
from parcelstar.llm.html_extraction import extract_main_text
from parcelstar.llm.mixing import mix_sources
from parcelstar.llm.reply_trees import ReplyTrees
from parcelstar.llm.simhash import near_duplicate_groups
from parcelstar.llm.toxicity import fit_toxicity, score_toxicity
from parcelstar.scratch import new_scratch_path
from parcelstar.session import configure

TOKENIZER_NAME = "byte_bpe_50k.json"
END_ID = 0
TOXICITY_THRESHOLD = 0.7


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return configure(spark).read.parquet(f"{data_dir}/{name}.parquet")


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip all documents through a token store and return each one's offset, token count and checksum."""
    return token_store.token_checksums(
        tokenize(read_table(spark, data_dir, "documents"))
    )


def tokenize(
    documents: DataFrame, store_dir: str | None = None, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize the documents into a token store and read it back.

    ``store_dir`` defaults to a new path in the checkpoint directory, and ``tokenizer_dir`` to ``$TOKENIZER_DIR``.
    """
    spark = documents.sparkSession
    store_dir = store_dir or new_scratch_path(spark, "tokens")
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_NAME
    )
    token_store.write_tokens(documents, store_dir, tokenizer_path, END_ID)
    return token_store.read_tokens(spark, store_dir)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    return extract_main_text(read_table(spark, data_dir, "pages"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under context tree and unigram models trained on four of five folds."""
    documents = read_table(spark, data_dir, "documents")
    held_out = in_fold(5, 1)
    baseline = context_tree.unigram_baseline(documents, ~held_out)
    scores = baseline.join(
        context_tree.score_documents(documents, ~held_out), "doc_key"
    )
    return scores.withColumn("doc_id", F.col("doc_key.doc_id")).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        F.col("log10_probability").alias("score"),
        "n_bytes",
        "bits_per_byte",
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the smallest id in its near-duplicate group."""
    return near_duplicate_groups(read_table(spark, data_dir, "documents")).selectExpr(
        "doc_key.doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "first_key.doc_id AS component_id",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality signals and filter result, using its source as the host."""
    return host_rules.evaluate_document_quality(
        read_table(spark, data_dir, "documents")
    ).select(
        "doc_key.doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        F.arrays_overlap(
            "failed_rules", F.lit(["too_short", "repeated_passages"])
        ).alias("base_failed"),
        "kept",
        F.array_join("failed_rules", ",").alias("failed_rules"),
        "host",
        "host_failure_rate",
        "host_rejected",
    )


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format linear conversations, then hash the turns and loss-span text parsed back from each one."""

    def sha256_concat(texts: Column | str) -> Column:
        return F.sha2(F.array_join(texts, ""), 256)

    parsed = format_reply_trees(ReplyTrees.of_turns(turns)).withColumns(
        {
            "turns": parse_turns("text"),
            "trained": extract_trained_texts("text", "loss_spans"),
        }
    )
    return parsed.select(
        *alias_columns(
            conv_id="tree_id",
            n_turns="bigint(size(turns))",
            turns_sha256=sha256_concat(
                F.transform(
                    "turns",
                    lambda turn: F.format_string("%s\n%s\n", turn.role, turn.text),
                )
            ),
            loss_chars="bigint(length(array_join(trained, '')))",
            loss_sha256=sha256_concat("trained"),
            formatted_chars="bigint(length(text))",
        )
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained on two thirds of the labels."""
    documents = read_table(spark, data_dir, "documents")
    held_out = in_fold(3, 1)
    model = fit_toxicity(
        documents, read_table(spark, data_dir, "labels").where(~held_out)
    )
    return score_toxicity(documents, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample a more uniform source mixture, with a token budget equal to the size of the corpus."""
    samples = mix_sources(
        read_table(spark, data_dir, "documents"), columns=["doc_id", "source"]
    )
    return samples.select(
        "document.*", "epoch", "n_tokens", "source_weight", "position"
    )


def boilerplate_line_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines found in ten or more documents, and return line counts and a hash of each remaining text."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    bitmaps = line_dedup.build_keep_bitmaps(
        documents, min_documents=10, keep_first=False
    )
    cleaned = line_dedup.apply_keep_bitmaps(documents, bitmaps)
    return cleaned.select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256")
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item and identify the matching item."""
    return flag_contaminated(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
