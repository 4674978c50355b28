"""Entity resolution for addresses and records that refer to the same property."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelstar.functions.columns import alias_columns
from parcelstar.functions.text import address_key, null_if_placeholder
from parcelstar.operators.components import with_component
from parcelstar.operators.salting import salted_lookup, with_group_aggregates
from parcelstar.scratch import checkpointed


def find_address_variants(records: DataFrame) -> DataFrame:
    """Find addresses with multiple spellings and map each variant to the most frequent one."""
    address_counts = (
        records.where("formatted_address IS NOT NULL")
        .groupBy("formatted_address")
        .count()
    )
    key = address_key("formatted_address")
    keyed = address_counts.select(
        "formatted_address", *alias_columns(address_key=key, record_count="count")
    )
    most_frequent = (
        "min_by(formatted_address, struct(-record_count, formatted_address))"
    )
    variants = with_group_aggregates(
        keyed,
        ["address_key"],
        "formatted_address",
        preferred_address=most_frequent,
        n="count(*)",
    )
    return variants.where("address_key != '' AND n > 1").drop("n")


def build_identity_clusters(records: DataFrame) -> DataFrame:
    """Assign each record to a cluster of records linked transitively by shared property IDs or parcel numbers.

    Records with the same ID and parcel are merged into one node, and each node is linked only to the first node for its
    ID and for its parcel. This keeps the edge count low relative to the record count, even under heavy skew such as one
    ID or parcel on a third of the records.
    """
    parcel_columns = [
        null_if_placeholder(name).alias(name)
        for name in ("state", "county", "assessor_id")
    ]
    parcel_key = F.when(
        parcel_columns[0].isNotNull()
        & parcel_columns[1].isNotNull()
        & parcel_columns[2].isNotNull(),
        F.struct(*parcel_columns),
    )
    keyed = records.select(
        "record_no",
        *alias_columns(id=null_if_placeholder("property_id"), parcel=parcel_key),
    )
    nodes = checkpointed(
        keyed.groupBy("id", "parcel").agg(
            *alias_columns(node="min(record_no)", records="count(*)")
        )
    )
    edges = checkpointed(
        _build_edges_to_first_node(nodes, "id").union(
            _build_edges_to_first_node(nodes, "parcel")
        )
    )
    aggregates = {
        "first": "min(node)",
        "size": "sum(records)",
        "ids": "count(DISTINCT id)",
    }
    clusters = with_group_aggregates(
        with_component(nodes, "node", edges), ["component"], "node", **aggregates
    )
    has_no_keys = "id IS NULL AND parcel IS NULL"
    return salted_lookup(
        keyed, checkpointed(clusters), ["id", "parcel"], "records", "record_no"
    ).select(
        "record_no",
        *alias_columns(
            cluster_id=f"if({has_no_keys}, record_no, first)",
            cluster_records=f"if({has_no_keys}, 1, size)",
            cluster_property_ids="ids",
        ),
    )


def _build_edges_to_first_node(nodes: DataFrame, key: str) -> DataFrame:
    keyed_nodes = nodes.where(F.col(key).isNotNull()).select(key, "node")
    shared_keys = (
        keyed_nodes.groupBy(key)
        .agg(*alias_columns(first="min(node)", holders="count(*)"))
        .where("holders > 1")
    )
    return (
        salted_lookup(keyed_nodes, checkpointed(shared_keys), [key], "holders", "node")
        .where("first != node")
        .drop(key)
    )
