"""Ownership and entity resolution queries over the records in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from parcelstar.model import LEGAL
from parcelstar.plans.matching import deeds, identity, owners, parties
from parcelstar.plans.transform.cleaning import clean
from parcelstar.plans.transform.stars import build_dimension_members
from parcelstar.sources.tables import read_records


def owner_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure ownership concentration in each ZIP code."""
    return owners.concentration(read_records(spark, data_dir))


def owner_portfolios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return portfolio size and geographic spread for owners of two or more properties."""
    return owners.portfolios(read_records(spark, data_dir))


def co_owner_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group owners who are linked transitively by shared titles."""
    return owners.group_co_owners(read_records(spark, data_dir))


def owner_name_near_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of owner names at edit distance 1 within a ZIP code."""
    return owners.find_near_matches(read_records(spark, data_dir))


def resolve_owner_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each owner name spelling to the ID of the person or organisation it refers to."""
    return parties.resolve_parties(read_records(spark, data_dir))


def address_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find spelling variants that split one address into multiple location dimension members."""
    return identity.find_address_variants(read_records(spark, data_dir))


def property_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster records that share a property ID or parcel number, directly or transitively."""
    return identity.build_identity_clusters(read_records(spark, data_dir))


def parse_legal_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the legal dimension with lot, block, plat, section and boundary attributes. Each text is parsed once."""
    return deeds.with_deed_attributes(
        build_dimension_members(clean(read_records(spark, data_dir)), LEGAL)
    )
