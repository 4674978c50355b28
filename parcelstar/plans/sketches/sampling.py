"""Deterministic stratified sampling."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelstar.operators.joins import lookup_join
from parcelstar.operators.ranking import top_n_per_group
from parcelstar.plans.records import county_or_default, get_current_records


def draw_audit_sample(records: DataFrame, rows_per_county: int = 20) -> DataFrame:
    """Sample the properties with the lowest SHA-256 id hashes per county, weighted by the inverse sampling fraction."""
    county_keys = ["state", "county"]
    properties = get_current_records(records, "state", county_or_default())
    sampled = top_n_per_group(
        properties,
        county_keys,
        [F.sha2("property_id", 256)],
        rows_per_county,
        "draw_no",
    )
    with_counts = lookup_join(
        sampled, properties.groupBy(*county_keys).count(), county_keys
    )
    return with_counts.withColumn(
        "weight", F.expr(f"count / least(count, {rows_per_county})")
    ).drop("count")
