"""Read objects from files that each contain a single JSON array, regardless of size or formatting.

Files up to about one input partition in size are parsed whole. Larger files are read in parallel as chunks delimited
by ``{``. A chunk starts an array element if it is preceded by an even number of quotes and exactly one unclosed
bracket. Each block (input split) computes quote parity and nesting depth for both possible start states, outside or
inside a string. Running totals across the blocks then determine the actual start state of each.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelstar.functions.columns import alias_columns, sum_preceding
from parcelstar.functions.json_values import is_object, parse_json_array
from parcelstar.operators.joins import broadcast_if_small
from parcelstar.scratch import materialize_as_parquet
from parcelstar.session import configure
from parcelstar.sources.text_blocks import (
    BLOCK_KEY,
    block_window,
    count_char,
    assign_file_ids,
    file_window,
    read_delimited_chunks,
)


def read_array_objects(
    spark: SparkSession, path: str, max_whole_bytes: int = 128 << 20
) -> DataFrame:
    """Read JSON array files into one row per object.

    Returns ``file_id`` (1-based, in path order), ``index`` (position among the file's objects) and ``record`` (a
    variant). Non-object elements are skipped. The job fails if a file is not a single valid JSON array.
    """
    files = (
        configure(spark)
        .read.format("binaryFile")
        .load(path)
        .withColumn("path", F.col("_metadata.file_path"))
    )
    is_small = F.col("length") <= max_whole_bytes
    elements = F.filter(
        _parse_array_or_fail(F.col("content").cast("string")), is_object
    )
    objects = files.where(is_small).select(
        "path", F.posexplode(elements).alias("index", "record")
    )
    parallelism = spark.sparkContext.defaultParallelism
    if len(files.inputFiles()) < parallelism:
        objects = objects.repartition(parallelism, "index")
    if not files.where(~is_small).isEmpty():
        objects = objects.union(
            _split_into_segments(
                read_delimited_chunks(spark, path, "{", larger_than=max_whole_bytes)
            )
        )
    return objects.join(assign_file_ids(files), "path").drop("path")


def _parse_array_or_fail(text: Column) -> Column:
    return F.coalesce(
        parse_json_array(text),
        F.raise_error(F.concat(F.lit("Not a JSON array: "), "path")),
    )


def _split_into_segments(chunks: DataFrame) -> DataFrame:
    """Group chunks into segments that run from one top-level object to the next, and parse each segment.

    A file is valid if every segment parses when wrapped as a standalone array.
    """
    chunks = materialize_as_parquet(_with_block_depths(chunks))
    # The first chunk of a file is also treated as starting with a brace, which offsets every depth by one.
    starts_element = F.expr(
        "int(odd_before = in_string AND depth_before + depths[in_string] = 2)"
    )
    flagged_chunks = chunks.join(
        _compute_block_start_states(chunks), BLOCK_KEY
    ).withColumn("begins", starts_element)
    segment_number = F.col("begun_before") + F.sum("begins").over(block_window())
    numbered_chunks = flagged_chunks.join(
        _compute_block_counts(flagged_chunks), BLOCK_KEY
    ).withColumn("number", segment_number)
    segments = numbered_chunks.groupBy("path", "number", "last_number").agg(
        *alias_columns(
            text="array_join(sort_array(collect_list(struct(place, value))).value, '{')"
        )
    )
    array_text = F.expr(
        "concat(if(number = 0, '', '[{'), text, if(number = last_number, '', '[]]'))"
    )
    objects = segments.select(
        "path",
        "number",
        F.explode(F.filter(_parse_array_or_fail(array_text), is_object)).alias(
            "record"
        ),
    )
    return objects.selectExpr("path", "number - 1 AS index", "record")


def _with_block_depths(chunks: DataFrame) -> DataFrame:
    """Add quote parity and nesting depth columns, relative to the start of each block.

    ``changes`` is the chunk's depth delta, and ``depths`` is the sum of the preceding deltas in its block. Both are
    arrays indexed by whether the block starts outside (0) or inside (1) a string.
    """

    def depth_delta(tokens: Column) -> Column:
        return (
            count_char("[", tokens)
            + count_char("{", tokens)
            - count_char("]", tokens)
            - count_char("}", tokens)
        )

    tokenized = chunks.withColumn(
        "marks",
        F.concat(F.lit("{"), F.regexp_replace("value", r'\\.|[^"\[\]}\\]++', "")),
    )
    with_parity = tokenized.withColumn("odd", count_char('"', "marks") % 2)
    with_parity = with_parity.withColumn(
        "odd_before", sum_preceding("odd", block_window()) % 2
    )
    tokens_by_state = (
        F.expr(f"""concat(if(odd_before = {in_string}, '', '"'), marks)""")
        for in_string in (0, 1)
    )
    deltas = F.array(
        *(
            depth_delta(F.regexp_replace(tokens, '"[^"]*+"?', ""))
            for tokens in tokens_by_state
        )
    )
    depths = F.array(
        *(
            sum_preceding(f"changes[{in_string}]", block_window())
            for in_string in (0, 1)
        )
    )
    return (
        with_parity.withColumn("changes", deltas)
        .withColumn("depths", depths)
        .drop("marks")
    )


def _compute_block_start_states(chunks: DataFrame) -> DataFrame:
    blocks = chunks.groupBy(*BLOCK_KEY).agg(
        *alias_columns(
            odd="sum(odd)", changes="array(sum(changes[0]), sum(changes[1]))"
        )
    )
    start_states = blocks.withColumn(
        "in_string", sum_preceding("odd", file_window()) % 2
    )
    start_depth = sum_preceding("changes[in_string]", file_window())
    return broadcast_if_small(
        start_states.select(*BLOCK_KEY, "in_string", start_depth.alias("depth_before"))
    )


def _compute_block_counts(flagged_chunks: DataFrame) -> DataFrame:
    """Compute each block's segment offset and the last segment number in its file.

    A trailing ``{`` at the end of a file produces no chunk. This is detected by checking the file size, and
    ``last_number`` is then set to -1 so that no segment is treated as the last.
    """
    blocks = flagged_chunks.groupBy(*BLOCK_KEY, "file_size").agg(
        *alias_columns(begun="sum(begins)", size="sum(octet_length(value) + 1)")
    )
    last_number_expr = "if(sum(size) OVER (PARTITION BY path) = file_size + 1, sum(begun) OVER (PARTITION BY path), -1)"
    count_columns = alias_columns(
        begun_before=sum_preceding("begun", file_window()), last_number=last_number_expr
    )
    return broadcast_if_small(blocks.select(*BLOCK_KEY, *count_columns))
