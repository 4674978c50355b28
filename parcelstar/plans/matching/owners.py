"""Property holdings by owner. Names are normalized to lower case with single spaces before comparison."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelstar.functions.columns import alias_columns
from parcelstar.functions.nested import assessment_in
from parcelstar.functions.text import tidy_name, normalize_names
from parcelstar.operators.components import with_component
from parcelstar.operators.near_matches import find_one_edit_pairs
from parcelstar.operators.salting import with_group_aggregates
from parcelstar.plans.records import get_current_records, owner_name, sale_time
from parcelstar.scratch import checkpointed


def _get_current_titles(records: DataFrame, *columns: Column | str) -> DataFrame:
    """Return each property's current record with the distinct normalized ``names`` on its title."""
    return get_current_records(
        records, normalize_names("owner.names").alias("names"), *columns
    )


def concentration(records: DataFrame) -> DataFrame:
    """Compute the top owner and Herfindahl index (sum of squared shares) per ZIP code, using first-listed owners."""
    properties = get_current_records(
        records, "zip_code", tidy_name(owner_name()).alias("name")
    )
    holdings = (
        properties.where("zip_code != '' AND name IS NOT NULL")
        .groupBy("zip_code", "name")
        .count()
    )
    return holdings.groupBy("zip_code").agg(
        *alias_columns(
            properties="sum(count)",
            owners="count(*)",
            top_owner="min_by(name, struct(-count, name))",
            top_share="max(count) / sum(count)",
            concentration="sum(pow(count, 2)) / pow(sum(count), 2)",
        )
    )


def portfolios(
    records: DataFrame, tax_year: int = 2023, min_properties: int = 2
) -> DataFrame:
    """Summarize the holdings of owners with at least ``min_properties``. A shared property counts in full for each owner."""
    titles = _get_current_titles(
        records, "state", assessment_in(tax_year).alias("assessed"), sale_time()
    )
    holdings = titles.withColumn("is_shared", F.array_size("names") > 1).withColumn(
        "owner_name", F.explode("names")
    )
    totals = holdings.groupBy("owner_name").agg(
        *alias_columns(
            properties="count(*)",
            shared="count_if(is_shared)",
            states="count(DISTINCT state)",
        ),
        F.sum("assessed").alias(f"assessed_{tax_year}"),
        *alias_columns(first_sale="min(sale_time)", last_sale="max(sale_time)"),
    )
    return totals.where(F.col("properties") >= min_properties)


def group_co_owners(records: DataFrame) -> DataFrame:
    """Assign each owner name to a group of names linked transitively by shared titles.

    Each title links its lexicographically smallest name to the others, which gives the same connected components as
    linking all pairs. The title is counted under that name, so a group counts each property only once.
    """
    titles = _get_current_titles(records).select(
        F.array_min("names").alias("first_name"), "names"
    )
    mentions = titles.select("first_name", F.explode("names").alias("owner_name"))
    edges = checkpointed(mentions.groupBy("first_name", "owner_name").count())
    owners = edges.groupBy("owner_name").agg(
        F.expr("sum(if(owner_name = first_name, count, 0)) AS titles")
    )
    return with_group_aggregates(
        with_component(owners, "owner_name", edges.drop("count")),
        ["component"],
        row_id="owner_name",
        group_name="min(owner_name)",
        group_size="count(*)",
        group_properties="sum(titles)",
    ).drop("titles", "component")


def find_near_matches(records: DataFrame) -> DataFrame:
    """Find pairs of first-listed owner names at edit distance 1 within a ZIP code, with their record counts."""
    grouped = records.where("zip_code != ''").groupBy(
        "zip_code", tidy_name(owner_name()).alias("name")
    )
    name_counts = grouped.agg(F.count("*").alias("records")).where("name IS NOT NULL")
    return find_one_edit_pairs(name_counts, "name", within=["zip_code"])
