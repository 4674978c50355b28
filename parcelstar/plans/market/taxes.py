"""County assessment and tax statistics, based on each property's current record."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelstar.functions.columns import alias_columns
from parcelstar.functions.nested import assessment_in, tax_paid_in, yearly_amounts
from parcelstar.model import TAX_YEARS
from parcelstar.operators.quantiles import with_median
from parcelstar.plans.records import (
    county_or_default,
    get_current_records,
    get_market_sales,
)

COUNTY_KEY = ["state", "county"]


def compute_tax_burden(
    records: DataFrame, tax_years: Sequence[int] = TAX_YEARS
) -> DataFrame:
    """Compute the effective tax rate and year-over-year assessment growth per county and year.

    Growth only includes properties assessed in both years.
    """
    yearly_columns = [
        alias_columns(
            tax_year=F.lit(year),
            assessed=assessment_in(year),
            paid=tax_paid_in(year),
            earlier=assessment_in(year - 1),
        )
        for year in tax_years
    ]
    properties = get_current_records(
        records,
        "state",
        county_or_default(),
        F.array(*map(F.struct, yearly_columns)).alias("years"),
    )
    yearly_taxes = properties.select(*COUNTY_KEY, F.inline("years")).where(
        "assessed > 0 AND paid > 0"
    )
    return yearly_taxes.groupBy(*COUNTY_KEY, "tax_year").agg(
        *alias_columns(
            properties="count(*)",
            assessed_total="sum(assessed)",
            tax_total="sum(paid)",
            effective_rate="sum(paid) / sum(assessed)",
            growth_factor="sum(assessed) FILTER (WHERE earlier > 0) / sum(earlier) FILTER (WHERE earlier > 0)",
        )
    )


def compute_assessment_ratios(records: DataFrame) -> DataFrame:
    """Compute assessment-to-price ratio statistics per county, using the latest assessment as of each sale year.

    ``dispersion`` is the coefficient of dispersion (COD): the mean absolute deviation from the median ratio, divided by
    that median.
    """
    sales = get_market_sales(records, "state", county_or_default(), "tax_assessment")
    assessments_as_of_sale = F.filter(
        yearly_amounts("tax_assessment", "value"),
        lambda entry: (entry["amount"] > 0) & (entry["tax_year"] <= F.col("sale_year")),
    )
    assessed_sales = sales.withColumn(
        "assessed", F.array_max(assessments_as_of_sale)["amount"]
    ).where("assessed IS NOT NULL")
    ratio_inputs = assessed_sales.select(
        *COUNTY_KEY, "record_no", "assessed", "last_sale_price"
    )
    ratios = with_median(
        ratio_inputs.withColumn("ratio", F.expr("assessed / last_sale_price")),
        COUNTY_KEY,
        "ratio",
    )
    return ratios.groupBy(*COUNTY_KEY).agg(
        *alias_columns(
            sales="count(*)",
            median_ratio="max(median_ratio)",
            weighted_ratio="sum(assessed) / sum(last_sale_price)",
            dispersion="try_divide(avg(abs(ratio - median_ratio)), max(median_ratio))",
        )
    )
