"""Convert raw documents to token ids: filter, deduplicate, decontaminate, mix and tokenize.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory, and all but the last preserve the
input columns. See each operator's docstring for how it handles NULLs, ties and duplicate rows.
"""

from __future__ import annotations

from argparse import ArgumentParser
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from parcelstar.llm.decontamination import drop_contaminated
from parcelstar.llm.host_rules import drop_low_quality
from parcelstar.llm.mixing import mix_sources
from parcelstar.llm.queries import read_table, tokenize
from parcelstar.llm.simhash import drop_near_duplicates
from parcelstar.llm.token_store import token_checksums
from parcelstar.scratch import removing_scratch_tables, new_temporary_path
from parcelstar.session import build_session


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule (including empty ones) or come from a rejected source."""
    return drop_low_quality(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the smallest id in each group."""
    return drop_near_duplicates(docs, shingle_words=3, radius=2)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the benchmark table in ``sf_dir``."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def source_mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Rebalance the sources within the same token budget. A document sampled twice yields two rows."""
    return mix_sources(docs).select("document.*")


def token_output(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write all rows to a token store, then read back each row's position, length and checksum."""
    return token_checksums(tokenize(docs))


STAGES = [
    ("quality_rules", quality_rules),
    ("near_duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("source_mixing", source_mixing),
    ("token_output", token_output),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``. The token store remains in the checkpoint directory."""
    return _run_stages(spark, sf_dir, STAGES)


def main(arguments: Sequence[str] | None = None) -> None:
    """Turn a data folder's documents into a token store."""
    parser = ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "--data-dir",
        required=True,
        help="folder with documents.parquet and benchmark.parquet",
    )
    parser.add_argument(
        "--output", required=True, help="new folder for the token store"
    )
    parser.add_argument(
        "--tokenizer-dir", help="folder with the tokenizer file ($TOKENIZER_DIR)"
    )
    options = parser.parse_args(arguments)
    with removing_scratch_tables():
        tokenize(
            _run_stages(build_session(), options.data_dir, STAGES[:-1]),
            options.output,
            options.tokenizer_dir,
        )


def _run_stages(
    spark: SparkSession, sf_dir: str, stages: Sequence[tuple[str, Callable]]
) -> DataFrame:
    """Run the stages in order, checkpointing each to Parquet so executor loss never recomputes an earlier stage."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in stages:
        checkpoint_path = new_temporary_path(spark, name)
        with removing_scratch_tables():
            stage(spark, docs, sf_dir).write.parquet(checkpoint_path)
        docs = spark.read.parquet(checkpoint_path)
    return docs


if __name__ == "__main__":
    main()
