"""Sliding-window failure and latency metrics for the API extract."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelstar.functions.columns import alias_columns
from parcelstar.schemas import RESPONSE_SCHEMA
from parcelstar.sources.responses import body_elements
from parcelstar.sources.store import TableStore
from parcelstar.streaming.landing import Landing
from parcelstar.streaming.repeats import deduplicate_stream

HEALTH_WINDOWS = "health_windows"

# Per-response values, summed in every window that contains the response.
_ADDITIVE_METRICS = {
    "responses": "1L",
    "failures": "bigint(failed)",
    "throttled": "bigint(status_code <=> 429)",
    "timed": "bigint(latency_ms IS NOT NULL)",
    "total_latency_ms": "bigint(latency_ms)",
}


def watch_fetch_health(
    landing: Landing,
    store: TableStore,
    length: str = "1 hour",
    slide: str = "15 minutes",
) -> None:
    """Incrementally update the metrics for each window. Duplicates are counted once, and late responses are included.

    Response bodies are validated and dropped before the shuffle, which keeps them out of the state store.
    """

    def update_window_metrics(
        store: TableStore, batch: DataFrame, batch_id: int
    ) -> None:
        batch_metrics = batch.withColumn(
            "span", F.window("fetched_at", length, slide)
        ).select(
            *alias_columns(
                window_start="span.start",
                window_end="span.end",
                **_ADDITIVE_METRICS,
                max_latency_ms="latency_ms",
            )
        )
        by_window = store.with_stored(HEALTH_WINDOWS, batch_metrics).groupBy(
            "window_start", "window_end"
        )
        window_metrics = by_window.agg(
            *alias_columns(
                **{name: F.sum(name) for name in _ADDITIVE_METRICS},
                max_latency_ms="max(max_latency_ms)",
            )
        )
        store.commit(
            {HEALTH_WINDOWS: store.write(HEALTH_WINDOWS, window_metrics)},
            batch_id=batch_id,
        )

    responses = landing.follow(store.spark, RESPONSE_SCHEMA).select(
        "response_id",
        "fetched_at",
        "status_code",
        "latency_ms",
        body_elements().isNull().alias("failed"),
    )
    landing.apply_batches(deduplicate_stream(responses), store, update_window_metrics)


def read_fetch_health(store: TableStore) -> DataFrame:
    """Return the response, failure and throttled request counts, and mean and maximum latency, for each window."""
    mean_latency = "try_divide(total_latency_ms, timed) AS avg_latency_ms"
    return store.read(HEALTH_WINDOWS).selectExpr(
        "window_start",
        "window_end",
        "responses",
        "failures",
        "throttled",
        mean_latency,
        "max_latency_ms",
    )
