"""Ownership, sale, tax and attribute history for each property across all fetches."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parcelstar.functions.columns import alias_columns
from parcelstar.functions.dates import utc_date
from parcelstar.functions.measures import positive_or_null
from parcelstar.functions.nested import yearly_amounts
from parcelstar.functions.text import null_if_placeholder
from parcelstar.operators.joins import broadcast_if_small, lookup_join
from parcelstar.operators.ordered_groups import (
    OrderedGroups,
    group_size,
    next_row,
    previous_row,
    row_number,
)
from parcelstar.operators.ranking import last_row_per_group
from parcelstar.plans.records import (
    FETCH_ORDER,
    filter_dated_records,
    filter_identified_records,
    last_non_null,
    owner_name,
    sale_time,
)
from parcelstar.scratch import checkpointed

# Fields compared to detect changes between snapshots.
TRACKED_FIELDS = ("last_sale_price", "owner_name", "owner_occupied", "sale_time")

# Attributes that rarely change, so missing values can be filled from an earlier fetch.
STABLE_NUMERIC_FIELDS = (
    "bedrooms",
    "bathrooms",
    "square_footage",
    "lot_size",
    "year_built",
)
STABLE_TEXT_FIELDS = (
    "property_type",
    "zoning",
    "county",
    "assessor_id",
    "legal_description",
)


def ownership_periods(records: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with one row per run of consecutive fetches with the same known first owner.

    Each period ends when the next one begins.
    """
    observations = filter_identified_records(records).select(
        "property_id",
        *FETCH_ORDER,
        null_if_placeholder(owner_name()).alias("owner_name"),
    )
    period_starts = (
        OrderedGroups.of(
            observations.where("owner_name IS NOT NULL"), ["property_id"], FETCH_ORDER
        )
        .with_columns(
            sighting_no=row_number(),
            all_sightings=group_size(),
            before=previous_row("owner_name"),
        )
        .where("before IS NULL OR before.owner_name != owner_name")
        .with_columns(
            version_no=row_number(), successor=next_row("fetched_at", "sighting_no")
        )
    )
    return period_starts.rows().selectExpr(
        "property_id",
        "int(version_no) AS version_no",
        "owner_name",
        "fetched_at AS valid_from",
        "successor.fetched_at AS valid_to",
        "successor IS NULL AS is_current",
        "coalesce(successor.sighting_no, all_sightings + 1) - sighting_no AS sightings",
    )


def distinct_sales(records: DataFrame) -> DataFrame:
    """Deduplicate sales by property and sale time, keeping the latest positive price and the earliest fetch time."""
    groups = filter_dated_records(filter_identified_records(records)).groupBy(
        "property_id", "sale_time"
    )
    return groups.agg(
        *alias_columns(
            price=last_non_null(positive_or_null("last_sale_price")),
            first_seen="min(fetched_at)",
        )
    )


def with_previous_sale(sales: DataFrame) -> DataFrame:
    """Add the per-property sequence number ``sale_no`` and the time and price of the ``previous`` sale."""
    ordered_sales = OrderedGroups.of(
        checkpointed(sales), ["property_id"], ["sale_time"]
    )
    return ordered_sales.with_columns(
        sale_no=row_number(), previous=previous_row("sale_time", "price")
    ).rows()


def sale_history(records: DataFrame) -> DataFrame:
    """Return every distinct sale across all fetches, with the days elapsed and price ratio since the previous sale."""
    return with_previous_sale(distinct_sales(records)).select(
        "property_id",
        F.col("sale_no").cast("int"),
        "sale_time",
        "price",
        "first_seen",
        *alias_columns(
            days_held=F.datediff(utc_date("sale_time"), utc_date("previous.sale_time")),
            price_factor="price / previous.price",
        ),
    )


def tax_history(records: DataFrame) -> DataFrame:
    """Return the last fetched assessment and tax per property and tax year, with year-over-year assessment growth."""

    def explode_amounts(source_col: str, field: str, output_col: str) -> DataFrame:
        entries = F.inline(yearly_amounts(source_col, field)).alias(
            "tax_year", output_col
        )
        return filter_identified_records(records).select(
            "property_id", *FETCH_ORDER, entries
        )

    entries = explode_amounts("tax_assessment", "value", "assessed").unionByName(
        explode_amounts("property_taxes", "total", "paid"), allowMissingColumns=True
    )
    yearly_taxes = entries.groupBy("property_id", "tax_year").agg(
        *alias_columns(
            assessed_value=last_non_null(F.col("assessed")),
            tax_paid=last_non_null(F.col("paid")),
            revised="coalesce(min(assessed) != max(assessed), false)",
        )
    )
    # The window is bounded: a property has at most 10,000 four-digit years, however often it is fetched.
    previous_year_window = (
        Window.partitionBy("property_id").orderBy("tax_year").rangeBetween(-1, -1)
    )
    assessed = positive_or_null("assessed_value")
    return yearly_taxes.withColumn(
        "growth_factor", assessed / F.max(assessed).over(previous_year_window)
    )


def get_last_known_attributes(records: DataFrame) -> DataFrame:
    """Return each property's last known stable attributes and how many of them were recovered from earlier records."""
    attributes = {name: positive_or_null(name) for name in STABLE_NUMERIC_FIELDS} | {
        name: null_if_placeholder(name) for name in STABLE_TEXT_FIELDS
    }
    non_null_count = " + ".join(f"int({name} IS NOT NULL)" for name in attributes)
    observations = filter_identified_records(records).select(
        "property_id", *FETCH_ORDER, *alias_columns(**attributes)
    )
    merged = observations.groupBy("property_id").agg(
        *(last_non_null(F.col(name)).alias(name) for name in attributes),
        last_non_null(F.expr(non_null_count)).alias("in_last"),
    )
    return merged.withColumn("recovered", F.expr(f"{non_null_count} - in_last")).drop(
        "in_last"
    )


def diff_snapshots(records: DataFrame) -> DataFrame:
    """Return the properties added, removed or changed in each snapshot relative to the previous available snapshot."""
    state = F.struct(
        "record_no", "last_sale_price", owner_name(), "owner_occupied", sale_time()
    )
    observations = filter_identified_records(records).select(
        "property_id", "snapshot_date", *FETCH_ORDER, state.alias("new")
    )
    deduplicated = last_row_per_group(
        observations, ["property_id", "snapshot_date"], FETCH_ORDER
    )
    # Deduplication leaves one row per property and snapshot, so this window is bounded by the number of days.
    window = Window.partitionBy("property_id").orderBy("snapshot_date")
    compared = lookup_join(
        deduplicated,
        broadcast_if_small(_get_adjacent_snapshots(records)),
        ["snapshot_date"],
    ).withColumns(
        {
            "old": F.when(
                F.lag("snapshot_date").over(window) == F.col("day_before"),
                F.lag("new").over(window),
            ),
            "stays": F.lead("snapshot_date")
            .over(window)
            .eqNullSafe(F.col("day_after")),
        }
    )
    changed_fields = F.concat_ws(
        ",",
        *(
            F.expr(f"if(old.{name} <=> new.{name}, NULL, '{name}')")
            for name in TRACKED_FIELDS
        ),
    )
    added = _build_change_struct("snapshot_date", "added", new="new.record_no")
    changed = _build_change_struct(
        "snapshot_date",
        "changed",
        changed_fields,
        old="old.record_no",
        new="new.record_no",
    )
    removed = _build_change_struct("day_after", "removed", old="new.record_no")
    events = F.array(
        F.when(F.expr("old IS NULL AND day_before IS NOT NULL"), added),
        F.when(F.col("old").isNotNull() & (changed_fields != ""), changed),
        F.when(~F.col("stays"), removed),
    )
    return compared.select(F.inline(events)).where("change_type IS NOT NULL")


def _build_change_struct(
    date_col: str,
    change_type: str,
    changed_fields: Column | None = None,
    old: str = "NULL",
    new: str = "NULL",
) -> Column:
    return F.struct(
        *alias_columns(
            snapshot_date=date_col,
            property_id="property_id",
            change_type=F.lit(change_type),
            changed_fields="string(NULL)" if changed_fields is None else changed_fields,
            old_record_no=f"bigint({old})",
            new_record_no=f"bigint({new})",
        )
    )


def _get_adjacent_snapshots(records: DataFrame) -> DataFrame:
    """Return the previous and next snapshot date for each snapshot. There is at most one row per day."""
    snapshot_dates = records.agg(
        F.sort_array(F.collect_set("snapshot_date")).alias("days")
    )
    return snapshot_dates.select(
        "days", F.posexplode("days").alias("index", "snapshot_date")
    ).select(
        "snapshot_date",
        *alias_columns(
            day_before="get(days, index - 1)", day_after="get(days, index + 1)"
        ),
    )
