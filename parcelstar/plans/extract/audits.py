"""Audits of the service's responses: daily failures, observed schema and data quality per snapshot."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parcelstar.functions.columns import alias_columns
from parcelstar.functions.geo import has_valid_coordinates
from parcelstar.functions.json_values import is_object, json_type
from parcelstar.functions.text import null_if_placeholder
from parcelstar.operators.joins import broadcast_if_small, lookup_join
from parcelstar.plans.records import owner_name, sale_time
from parcelstar.schemas import RECORD_FIELDS
from parcelstar.sources.responses import body_elements, failure_reason


def summarize_daily_runs(response_log: DataFrame) -> DataFrame:
    """Count responses, failures and records for every day in the log's date range, including days with no runs.

    Response bodies are reduced to counts before log rows are deduplicated, so the bodies are never shuffled.
    """
    parsed = response_log.withColumn("elements", body_elements())
    responses = parsed.select(
        "response_id",
        "snapshot_date",
        "record_limit",
        *alias_columns(
            failure=failure_reason(is_good=F.col("elements").isNotNull()),
            element_count="array_size(elements)",
            object_count=F.array_size(F.filter("elements", is_object)),
        ),
    ).distinct()
    daily_counts = responses.groupBy("snapshot_date").agg(
        *alias_columns(
            responses="count(*)",
            timeouts="count_if(failure = 'timeout')",
            http_errors="count_if(failure = 'http_error')",
            bad_bodies="count_if(failure = 'bad_body')",
            good="count_if(failure IS NULL)",
            records_asked="sum(record_limit)",
            records_received="sum(object_count)",
            stray_elements="sum(element_count - object_count)",
        )
    )
    date_spine = response_log.selectExpr(
        "explode(sequence(min(snapshot_date), max(snapshot_date))) AS snapshot_date"
    )
    return date_spine.join(daily_counts, "snapshot_date", "left").fillna(0)


def profile_field_types(raw_records: DataFrame) -> DataFrame:
    """Count raw records by top-level key and JSON type, with the first and last snapshot containing each pair."""
    fields = raw_records.select(
        "snapshot_date",
        F.explode(F.try_variant_get("record", "$", "map<string,variant>")).alias(
            "field_name", "value"
        ),
    )
    field_stats = fields.groupBy(
        "field_name", json_type("value").alias("json_type")
    ).agg(
        *alias_columns(
            record_count="count(*)",
            first_snapshot="min(snapshot_date)",
            last_snapshot="max(snapshot_date)",
        )
    )
    return field_stats.withColumn(
        "is_known",
        F.col("field_name").isin([field.json_name for field in RECORD_FIELDS]),
    )


def audit_snapshot_quality(records: DataFrame) -> DataFrame:
    """Count the records in each snapshot that cleaning would drop or fill with default values."""
    with_cutoff = lookup_join(
        records,
        broadcast_if_small(_get_late_arrival_cutoffs(records)),
        ["snapshot_date"],
    )
    return with_cutoff.groupBy("snapshot_date").agg(
        *alias_columns(
            record_count="count(*)",
            undated=F.count_if(sale_time().isNull()),
            no_id="count(*) - count_if(property_id != '')",
            repeats="count_if(property_id != '') - count(DISTINCT nullif(property_id, ''))",
            unpriced="count(*) - count_if(last_sale_price > 0)",
            unlocated=F.count_if(~has_valid_coordinates()),
            bad_zip=r"count(*) - count_if(zip_code RLIKE r'\A\d{5}\z')",
            no_owner=F.count_if(null_if_placeholder(owner_name()).isNull()),
            late="count_if(record_no > late_after)",
        )
    )


def _get_late_arrival_cutoffs(records: DataFrame) -> DataFrame:
    """Return, for each snapshot, the lowest ``record_no`` of any later snapshot. There is at most one row per day."""
    snapshot_starts = records.groupBy("snapshot_date").agg(
        F.min("record_no").alias("first_record_no")
    )
    later_snapshots_window = Window.orderBy(F.desc("snapshot_date")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    return snapshot_starts.select(
        "snapshot_date",
        F.min("first_record_no").over(later_snapshots_window).alias("late_after"),
    )
