"""Map grid aggregates, market areas and comparable sales, based on the coordinates of each property's current record."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelstar.functions.columns import alias_columns
from parcelstar.functions.geo import has_valid_coordinates, grid_cell
from parcelstar.functions.measures import positive_or_null
from parcelstar.operators.components import with_component
from parcelstar.operators.neighbours import nearest_neighbours
from parcelstar.operators.salting import skew_aware_lookup, with_group_aggregates
from parcelstar.plans.records import (
    MIN_MARKET_PRICE,
    get_current_records,
    sale_time,
    type_or_default,
)
from parcelstar.scratch import checkpointed

# (row, column) offsets for four of a cell's eight neighbours. Adjacency is symmetric, so the other four are redundant.
_FORWARD_NEIGHBOUR_OFFSETS = ((0, 1), (1, -1), (1, 0), (1, 1))


def _get_geocoded_properties(records: DataFrame, *columns: Column | str) -> DataFrame:
    return get_current_records(records, "latitude", "longitude", *columns).where(
        has_valid_coordinates()
    )


def aggregate_map_cells(
    records: DataFrame, zoom_levels: Sequence[int] = (1, 8, 64)
) -> DataFrame:
    """Compute property count, centroid, mean price and most common type per grid cell and zoom level (cells per degree)."""
    cell_keys = ["cells_per_degree", "cell_y", "cell_x"]
    zoom_cells = [
        F.struct(*alias_columns(cells_per_degree=F.lit(zoom), **grid_cell(zoom)))
        for zoom in zoom_levels
    ]
    properties = _get_geocoded_properties(
        records, type_or_default(), positive_or_null("last_sale_price").alias("price")
    )
    by_type = properties.select("*", F.inline(F.array(*zoom_cells))).groupBy(
        *cell_keys, "property_type"
    )
    type_totals = by_type.agg(
        *alias_columns(
            n="count(*)", latitudes="sum(latitude)", longitudes="sum(longitude)"
        ),
        *alias_columns(priced="count(price)", total="sum(price)"),
    )
    return type_totals.groupBy(*cell_keys).agg(
        *alias_columns(
            properties="sum(n)",
            mean_latitude="sum(latitudes) / sum(n)",
            mean_longitude="sum(longitudes) / sum(n)",
            avg_price="try_divide(sum(total), sum(priced))",
            main_type="min_by(property_type, struct(-n, property_type))",
        )
    )


def find_dense_areas(
    records: DataFrame, cells_per_degree: int = 64, min_properties: int = 5
) -> DataFrame:
    """Assign each dense grid cell to an area: a connected component of dense cells that share a side or corner."""
    cells = (
        _get_geocoded_properties(records)
        .groupBy(*alias_columns(**grid_cell(cells_per_degree)))
        .agg(F.count("*").alias("properties"))
    )
    dense_cells = checkpointed(
        cells.where(F.col("properties") >= min_properties).withColumn(
            "cell", _cell_id(0, 0)
        )
    )
    neighbour_ids = F.array(
        *(_cell_id(*offset) for offset in _FORWARD_NEIGHBOUR_OFFSETS)
    )
    edges = dense_cells.select("cell", F.explode(neighbour_ids).alias("to")).join(
        dense_cells.selectExpr("cell AS to"), "to", "semi"
    )
    return with_group_aggregates(
        with_component(dense_cells, "cell", edges),
        ["component"],
        row_id="cell",
        area_y="min(cell_y)",
        area_x="min_by(cell_x, cell)",
        area_cells="count(*)",
        area_properties="sum(properties)",
    ).drop("cell", "component")


def _cell_id(row_offset: int, column_offset: int) -> Column:
    """Return the numeric ID of the cell at the given offset. IDs sort by row, then by column."""
    return F.expr(f"(cell_y + {row_offset}) * {1 << 32} + cell_x + {column_offset}")


def find_comparable_sales(
    records: DataFrame, max_comps: int = 5, radius_m: int = 1000
) -> DataFrame:
    """Find the nearest market sales of the same type for each property, breaking distance ties by most recent sale."""
    properties = _get_geocoded_properties(
        records, "property_type", "last_sale_price", sale_time()
    ).where("property_type IS NOT NULL")
    recency = F.when(
        F.col("last_sale_price") >= MIN_MARKET_PRICE, -F.unix_micros("sale_time")
    )
    subjects = checkpointed(
        properties.withColumn("preference", recency).withColumnRenamed(
            "record_no", "point_id"
        )
    )
    neighbours = nearest_neighbours(subjects, ["property_type"], max_comps, radius_m)
    sales = subjects.where("preference IS NOT NULL")
    comps = sales.select(
        *alias_columns(
            neighbour_id="point_id",
            comp_property_id="property_id",
            comp_price="last_sale_price",
        )
    )
    with_prices = skew_aware_lookup(neighbours, comps, ["neighbour_id"], "point_id")
    with_property_ids = with_prices.join(
        subjects.select("point_id", "property_id"), "point_id"
    )
    return with_property_ids.selectExpr(
        "property_id",
        "rank AS comp_rank",
        "comp_property_id",
        "distance_m",
        "comp_price",
    )
