"""Test data builders and Spark test helpers. All names, addresses and amounts are synthetic."""

from __future__ import annotations

import datetime as dt
import json
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from types import SimpleNamespace
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from parcelstar.model import FULL_STAR
from parcelstar.schemas import RECORD_SCHEMA, RESPONSE_SCHEMA, staged_schema

FIRST_DAY = dt.date(2024, 11, 4)


def day(offset: int) -> dt.date:
    """Return the snapshot date ``offset`` days after the first snapshot."""
    return FIRST_DAY + dt.timedelta(days=offset)


def at_minute(offset: int) -> dt.datetime:
    """Return the UTC timestamp ``offset`` minutes after the start of the first snapshot."""
    return dt.datetime.combine(FIRST_DAY, dt.time(), dt.timezone.utc) + dt.timedelta(
        minutes=offset
    )


def sold(date: str) -> str:
    """Return a valid sale date string for midnight UTC on the given date."""
    return f"{date}T00:00:00.000Z"


def make_df(
    spark: SparkSession, schema: str, rows: Iterable[Mapping[str, Any] | tuple]
) -> DataFrame:
    """Create a DataFrame from tuples or mappings. Omitted columns are NULL."""
    struct = StructType.fromDDL(schema)
    row_dicts = [
        row if isinstance(row, Mapping) else dict(zip(struct.names, row))
        for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(row_dicts, to_arrow_schema(struct)), struct
    )


def records(spark: SparkSession, *rows: Mapping[str, Any]) -> DataFrame:
    """Create property records with sequential default numbers and fetch times. ``names`` sets ``owner.names``."""

    def with_defaults(index: int, row: Mapping[str, Any]) -> dict[str, Any]:
        owner = {"owner": {"names": row["names"]}} if "names" in row else {}
        return {
            "record_no": index,
            "snapshot_date": FIRST_DAY,
            "fetched_at": at_minute(index),
            **owner,
            **row,
        }

    return make_df(
        spark,
        RECORD_SCHEMA,
        [with_defaults(index, row) for index, row in enumerate(rows)],
    )


def responses(spark: SparkSession, *rows: Mapping[str, Any]) -> DataFrame:
    """Create logged API responses with a default status of 200. A list ``body`` is serialized as JSON."""

    def with_defaults(index: int, row: Mapping[str, Any]) -> dict[str, Any]:
        body = (
            {"body": json.dumps(row["body"])}
            if isinstance(row.get("body"), list)
            else {}
        )
        defaults = {
            "snapshot_date": FIRST_DAY,
            "fetched_at": at_minute(0),
            "record_limit": 2,
            "status_code": 200,
        }
        return {"response_id": index, **defaults, **row, **body}

    return make_df(
        spark,
        RESPONSE_SCHEMA,
        [with_defaults(index, row) for index, row in enumerate(rows)],
    )


def make_staged_tables(
    spark: SparkSession, **tables: list[Mapping[str, Any]]
) -> dict[str, DataFrame]:
    """Create all six staged tables with ``line_no`` starting at 1. Omitted tables are empty."""
    return {
        table.name: make_df(
            spark,
            staged_schema(table),
            [
                {"line_no": index, **row}
                for index, row in enumerate(tables.get(table.name, []), start=1)
            ],
        )
        for table in FULL_STAR.tables
    }


def collect_sorted(df: DataFrame, *columns: Column | str) -> list[tuple]:
    """Collect rows as sorted tuples, with NULLs last."""
    selected_df = df.select(*columns) if columns else df
    return sorted(
        map(tuple, selected_df.collect()),
        key=lambda row: [(value is None, value) for value in row],
    )


def evaluate(
    spark: SparkSession,
    expression: Column,
    texts: Iterable[str | None],
    column: str = "text",
) -> dict:
    """Evaluate an expression over a string column and return a mapping from each input to its result."""
    return dict(
        make_df(spark, f"{column} string", [(text,) for text in texts])
        .select(column, expression)
        .collect()
    )


@contextmanager
def settings(spark: SparkSession, changes: Mapping[str, Any]) -> Iterator[None]:
    """Temporarily override the Spark session configuration."""
    original_conf = {key: spark.conf.get(key, None) for key in changes}
    for key, value in changes.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def shuffle_counter(spark: SparkSession) -> Iterator[SimpleNamespace]:
    """Measure shuffle writes for stages run inside the block. ``rows`` and ``bytes`` are populated on exit."""
    context = spark.sparkContext._jsc.sc()
    first_stage_id = context.dagScheduler().nextStageId()
    metrics = SimpleNamespace(rows=0, bytes=0)
    yield metrics
    context.listenerBus().waitUntilEmpty()
    for stage_id in range(first_stage_id, context.dagScheduler().nextStageId()):
        if spark.sparkContext.statusTracker().getStageInfo(stage_id):
            stage = context.statusStore().lastStageAttempt(stage_id)
            metrics.rows += stage.shuffleWriteRecords()
            metrics.bytes += stage.shuffleWriteBytes()
    assert metrics.rows, "no shuffle was seen"


def get_final_plan(df: DataFrame) -> str:
    """Execute a DataFrame and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
