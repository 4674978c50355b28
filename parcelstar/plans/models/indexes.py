"""Exact least-squares price models. Spark aggregates the sales, leaving at most one equation per year to solve."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parcelstar.functions.columns import alias_columns
from parcelstar.functions.dates import utc_year
from parcelstar.plans.history.timelines import distinct_sales, with_previous_sale
from parcelstar.plans.records import (
    MIN_MARKET_PRICE,
    PLAUSIBLE_SQUARE_FEET,
    get_market_sales,
)
from parcelstar.scratch import checkpointed

# Reference floor area and sale year at which a county's base price is evaluated.
BASE_SQUARE_FEET = 1500
BASE_YEAR = 2020

# Size and year are treated as collinear if 1 - r^2 between them does not exceed this tolerance.
_COLLINEARITY_TOLERANCE = 1e-10


def fit_county_regressions(records: DataFrame, min_sales: int = 20) -> DataFrame:
    """Regress log price (p) on log size (s) and time (t) per county, using covariances computed in a single pass."""
    sales = get_market_sales(records, "state", "county", "square_footage").dropna(
        subset=["state", "county"]
    )
    observations = sales.where(
        F.col("square_footage").between(*PLAUSIBLE_SQUARE_FEET)
    ).selectExpr(
        "state",
        "county",
        "ln(last_sale_price) AS p",
        f"ln(square_footage / {BASE_SQUARE_FEET}) AS s",
        f"double(sale_year - {BASE_YEAR}) AS t",
    )
    moments = observations.groupBy("state", "county").agg(
        *alias_columns(
            sales="count(*)",
            varies="min(p) < max(p) AND min(s) < max(s) AND min(t) < max(t)",
        ),
        *(F.avg(name).alias(f"mean_{name}") for name in "pst"),
        *(
            F.covar_pop(a, b).alias(a + b)
            for a, b in ("pp", "ps", "pt", "ss", "st", "tt")
        ),
    )
    determinant = f"if(varies AND ss * tt - st * st > {_COLLINEARITY_TOLERANCE} * ss * tt, ss * tt - st * st, NULL)"
    slopes = moments.where(F.col("sales") >= min_sales).withColumns(
        {
            "by_size": F.expr(f"(ps * tt - pt * st) / {determinant}"),
            "by_year": F.expr(f"(pt * ss - ps * st) / {determinant}"),
        }
    )
    return slopes.selectExpr(
        "state",
        "county",
        "sales",
        "exp(mean_p - by_size * mean_s - by_year * mean_t) AS base_price",
        "by_size AS size_elasticity",
        "exp(by_year) AS yearly_factor",
        "try_divide(by_size * ps + by_year * pt, pp) AS r_squared",
    )


def fit_zip_year_levels(records: DataFrame) -> DataFrame:
    """Return observed and fitted price per square foot by ZIP code and year, using a two-way fixed effects model."""
    sales = get_market_sales(records, "zip_code", "square_footage").where(
        "zip_code != '' AND square_footage > 0"
    )
    zip_year_stats = checkpointed(
        sales.groupBy("zip_code", "sale_year").agg(
            *alias_columns(
                sales="count(*)", level="avg(ln(last_sale_price) - ln(square_footage))"
            )
        )
    )
    with_year_effect = zip_year_stats.withColumn(
        "year_effect", _solve_year_effects(zip_year_stats)
    )
    zip_effect = _zip_mean(F.col("level") - F.col("year_effect"))
    return with_year_effect.select(
        "zip_code",
        "sale_year",
        "sales",
        *alias_columns(
            observed_rate="exp(level)",
            fitted_rate=F.exp(zip_effect + F.col("year_effect")),
        ),
    )


def _zip_mean(value: Column) -> Column:
    """Return the mean per ZIP code, weighted by sale count. Each window partition has only one row per year."""
    zip_window = Window.partitionBy("zip_code")
    return F.sum(value * F.col("sales")).over(zip_window) / F.sum("sales").over(
        zip_window
    )


def _solve_year_effects(zip_year_stats: DataFrame) -> Column:
    """Solve for the year fixed effects after demeaning within each ZIP code (Frisch-Waugh-Lovell)."""
    years = sorted(
        row.sale_year for row in zip_year_stats.select("sale_year").distinct().collect()
    )
    if not years:
        return F.lit(0.0)
    zip_window = Window.partitionBy("zip_code")
    demeaned = zip_year_stats.withColumns(
        {
            "zip_years": F.map_from_entries(
                F.collect_list(F.struct("sale_year", "sales")).over(zip_window)
            ),
            "weight": F.col("sales") / F.sum("sales").over(zip_window),
            "gap": F.col("level") - _zip_mean(F.col("level")),
        }
    )
    years_sql = f"array({', '.join(map(str, years))})"
    overlap = array_to_vector(
        F.expr(f"transform({years_sql}, year -> weight * coalesce(zip_years[year], 0))")
    )
    year_totals = demeaned.groupBy("sale_year").agg(
        *alias_columns(
            sales="sum(sales)", gap="sum(gap * sales)", overlap=Summarizer.sum(overlap)
        )
    )
    equations = sorted(year_totals.collect(), key=lambda row: row.sale_year)
    normal_matrix = np.diag([float(row.sales) for row in equations]) - np.array(
        [row.overlap.toArray() for row in equations]
    )
    rhs = np.array([row.gap for row in equations])
    effects = np.zeros(len(years))
    for component in _find_connected_years(normal_matrix):
        effects[component] = _solve_relative_to_last_year(normal_matrix, rhs, component)
    entries = ", ".join(
        f"{year}, {effect!r}D" for year, effect in zip(years, effects.tolist())
    )
    return F.expr(f"map({entries})[sale_year]")


def compute_repeat_sales_index(records: DataFrame) -> DataFrame:
    """Compute a yearly price index from consecutive sales of the same property (Bailey, Muth and Nourse, 1963).

    The latest year is the base (100). Years not connected to it through sale pairs are omitted.
    """
    sales = (
        distinct_sales(records)
        .where(F.col("price") >= MIN_MARKET_PRICE)
        .drop("first_seen")
    )
    sale_pairs = with_previous_sale(sales).select(
        *alias_columns(
            bought=utc_year("previous.sale_time"),
            sold=utc_year("sale_time"),
            gain="ln(price / previous.price)",
        )
    )
    year_pair_stats = (
        sale_pairs.where("bought != sold")
        .groupBy("bought", "sold")
        .agg(F.count("*"), F.sum("gain"))
        .collect()
    )
    years = sorted({year for row in year_pair_stats for year in row[:2]})
    year_to_index = {year: index for index, year in enumerate(years)}
    normal_matrix = np.zeros((len(years), len(years)))
    rhs = np.zeros(len(years))
    for purchase_year, sale_year, count, log_return_sum in year_pair_stats:
        pair_indices = [year_to_index[purchase_year], year_to_index[sale_year]]
        normal_matrix[np.ix_(pair_indices, pair_indices)] += [
            [count, -count],
            [-count, count],
        ]
        rhs[pair_indices] += [-log_return_sum, log_return_sum]
    latest_component = next(
        (
            component
            for component in _find_connected_years(normal_matrix)
            if len(years) - 1 in component
        ),
        [],
    )
    output_arrays = {
        "sale_year": pa.array([years[index] for index in latest_component], pa.int32()),
        "pairs": pa.array(
            [int(normal_matrix[index, index]) for index in latest_component], pa.int64()
        ),
        "price_index": pa.array(
            100
            * np.exp(
                _solve_relative_to_last_year(normal_matrix, rhs, latest_component)
            ),
            pa.float64(),
        ),
    }
    return records.sparkSession.createDataFrame(pa.table(output_arrays))


def _find_connected_years(normal_matrix: np.ndarray) -> list[list[int]]:
    """Return the connected components as sorted lists of year indices. Effects are only comparable within a component."""
    components = []
    unvisited = set(range(len(normal_matrix)))
    while unvisited:
        component = [unvisited.pop()]
        for year_index in component:
            neighbours = unvisited.intersection(
                np.flatnonzero(normal_matrix[year_index]).tolist()
            )
            unvisited -= neighbours
            component.extend(neighbours)
        components.append(sorted(component))
    return components


def _solve_relative_to_last_year(
    normal_matrix: np.ndarray, rhs: np.ndarray, component: list[int]
) -> np.ndarray:
    """Solve the normal equations for one connected component, fixing its last year's effect at 0."""
    effects = np.zeros(len(component))
    free_indices = component[:-1]
    if free_indices:
        effects[:-1] = np.linalg.solve(
            normal_matrix[np.ix_(free_indices, free_indices)], rhs[free_indices]
        )
    return effects
