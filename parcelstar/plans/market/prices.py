"""Price statistics. Only each property's current record is used, so repeated fetches don't bias the results."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parcelstar.functions.columns import alias_columns
from parcelstar.functions.dates import utc_date
from parcelstar.functions.nested import feature_entries
from parcelstar.operators.quantiles import exact_quantiles, with_median
from parcelstar.operators.ranking import top_n_per_group
from parcelstar.operators.salting import salted_lookup
from parcelstar.plans.records import (
    MIN_MARKET_PRICE,
    county_or_default,
    get_current_sales,
    owner_name,
)
from parcelstar.scratch import checkpointed


def rated_sales(records: DataFrame, *columns: str) -> DataFrame:
    """Return current sales with a positive price and floor area, adding the price per square foot as ``rate``."""
    sales = get_current_sales(records, "last_sale_price", "square_footage", *columns)
    valid_sales = sales.where("last_sale_price > 0 AND square_footage > 0")
    return valid_sales.withColumn(
        "rate", F.expr("try_divide(last_sale_price, square_footage)")
    )


def compute_price_per_sqft_quartiles(records: DataFrame) -> DataFrame:
    """Compute exact quartiles of the price per square foot by ZIP code and sale year."""
    market_keys = ["zip_code", "sale_year"]
    sales = checkpointed(
        rated_sales(records, "zip_code").select(*market_keys, "rate", "record_no")
    )
    quartiles = exact_quantiles(
        sales, market_keys, "rate", {"p25": 0.25, "p50": 0.5, "p75": 0.75}
    )
    return quartiles.withColumnRenamed("group_size", "properties")


def get_top_sales(records: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` highest-priced sales in each county, breaking ties by most recent sale."""
    county_keys = ["state", "county"]
    sales = get_current_sales(
        records,
        "state",
        county_or_default(),
        "formatted_address",
        owner_name(),
        "last_sale_price",
    )
    order_by = [F.desc("last_sale_price"), F.desc("sale_time"), "record_no"]
    return top_n_per_group(
        sales.where("last_sale_price > 0"), county_keys, order_by, top_n, "price_rank"
    ).select(
        *county_keys,
        "price_rank",
        "property_id",
        "formatted_address",
        "owner_name",
        "sale_time",
        "last_sale_price",
    )


def find_price_outliers(records: DataFrame, factor: float = 8) -> DataFrame:
    """Find sales whose price per square foot is over ``factor`` times above or below the median for their state and year."""
    sales = rated_sales(records, "state").select(
        "property_id", "state", "sale_year", "rate", "record_no"
    )
    rate, median = F.col("rate"), F.col("median_rate")
    direction = F.when(rate > median * factor, "high").when(
        rate < median / factor, "low"
    )
    flagged_sales = with_median(sales, ["state", "sale_year"], "rate").select(
        "property_id",
        "state",
        "sale_year",
        "rate",
        "median_rate",
        *alias_columns(peers="group_size", direction=direction),
    )
    return flagged_sales.where("direction IS NOT NULL")


def compute_feature_premiums(records: DataFrame) -> DataFrame:
    """For each feature value, compute the geometric mean of price per square foot relative to the county's yearly median."""
    market_keys = ["state", "county", "sale_year"]
    sales = rated_sales(records, "state", "county", "features").where(
        F.col("last_sale_price") >= MIN_MARKET_PRICE
    )
    sales_with_median = with_median(
        sales.select(*market_keys, "features", "rate", "record_no"), market_keys, "rate"
    )
    entries = sales_with_median.select(
        F.expr("ln(rate / median_rate) AS premium"),
        F.inline(feature_entries("features")),
    )
    return entries.groupBy("feature", "feature_value").agg(
        *alias_columns(properties="count(*)", relative_price="exp(avg(premium))")
    )


def compare_to_trailing_sales(
    records: DataFrame, lookback_days: int = 365
) -> DataFrame:
    """Compare each sale's price per square foot to its ZIP code's over the prior ``lookback_days``, excluding the sale date."""
    sales_with_zip = (
        rated_sales(records, "zip_code")
        .where("zip_code != ''")
        .withColumn("sale_date", utc_date("sale_time"))
    )
    sales = checkpointed(
        sales_with_zip.select(
            "property_id", "zip_code", "sale_date", "last_sale_price", "square_footage"
        )
    )
    daily_totals = sales.groupBy("zip_code", "sale_date").agg(
        *alias_columns(
            sales="count(*)", prices="sum(last_sale_price)", areas="sum(square_footage)"
        )
    )
    # Window over daily totals so that even a skewed ZIP code's partition has at most one row per day.
    trailing_window = (
        Window.partitionBy("zip_code")
        .orderBy(F.unix_date("sale_date"))
        .rangeBetween(-lookback_days, -1)
    )
    trailing_stats = daily_totals.select(
        "zip_code",
        "sale_date",
        "sales",
        *alias_columns(
            prior_sales=F.coalesce(F.sum("sales").over(trailing_window), F.lit(0)),
            prior_rate=F.sum("prices").over(trailing_window)
            / F.sum("areas").over(trailing_window),
        ),
    )
    joined = salted_lookup(
        sales,
        checkpointed(trailing_stats),
        ["zip_code", "sale_date"],
        "sales",
        "property_id",
    )
    relative_price = F.expr("try_divide(last_sale_price / square_footage, prior_rate)")
    return joined.withColumn("relative_price", relative_price).drop(
        "last_sale_price", "square_footage"
    )
