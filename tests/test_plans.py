"""Test the scans and shuffles in physical query plans."""

import re

from pyspark.sql import functions as F

from parcelstar.model import FACTS, FULL_STAR, OWNERS
from parcelstar.plans.market import sales
from parcelstar.plans.matching import owners
from parcelstar.plans.records import get_current_records
from parcelstar.plans.transform.cleaning import clean
from parcelstar.plans.transform.stars import (
    build_star,
    materialize_star_inputs,
    with_dimension_attributes,
)
from parcelstar.session import MAX_GROUP_ROWS_SETTING
from parcelstar.sources.tables import read_records, ensure_min_partitions
from tests.building import get_final_plan, settings

NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": -1}


def test_clean_avoids_shuffle_and_parses_json_once(spark, sample_dir):
    plan = get_final_plan(
        clean(read_records(spark, sample_dir)).select("record_no", "features")
    )
    assert "Exchange" not in plan
    assert plan.count("parseJson(concat([, features#") == 1


def test_sales_report_prunes_unused_columns(spark, sample_dir):
    plan = get_final_plan(
        sales.aggregate_by_state_and_year(read_records(spark, sample_dir))
    )
    assert (
        "ReadSchema: struct<state:string,last_sale_price:double,last_sale_date:string>"
        in plan
    )
    assert plan.count("Exchange") == 1


def test_current_records_use_predicate_pushdown_and_partial_aggregation(
    spark, sample_dir
):
    plan = get_final_plan(get_current_records(read_records(spark, sample_dir), "state"))
    assert "PushedFilters: [IsNotNull(property_id)" in plan
    assert re.search(r"Exchange.*\n.*partial_max_by", plan)


def test_owner_reports_avoid_window_functions(spark, sample_dir):
    for report in (owners.concentration, owners.portfolios):
        assert "Window" not in get_final_plan(report(read_records(spark, sample_dir)))


def test_ensure_min_partitions_is_noop_with_enough_partitions(spark):
    df = spark.range(100, numPartitions=spark.sparkContext.defaultParallelism)
    assert ensure_min_partitions(df) is df


def test_build_star_shuffles_measures_once_and_text_columns_only_for_their_dimension(
    spark, sample_dir
):
    with settings(spark, NO_BROADCAST):
        facts_df = build_star(
            materialize_star_inputs(clean(read_records(spark, sample_dir)))
        )[FACTS.name]
        plan = spark._jvm.PythonSQLUtils.explainString(
            facts_df._jdf.queryExecution(), "formatted"
        )
    shuffle_inputs = re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", plan)
    assert [
        sum(name in columns for columns in shuffle_inputs)
        for name in ("lot_size", "legal_description")
    ] == [1, 2]


def test_dimension_join_distributes_hot_and_null_keys_across_partitions(spark):
    facts_df = spark.range(6000).selectExpr(
        "id AS fact_id", "CASE id % 3 WHEN 0 THEN 1 WHEN 1 THEN id END AS owner_id"
    )
    tables = {
        FACTS.name: facts_df,
        OWNERS.name: spark.range(6000).selectExpr("id AS owner_id", "id AS owner_name"),
    }
    skew_conf = {
        "spark.sql.adaptive.coalescePartitions.enabled": False,
        MAX_GROUP_ROWS_SETTING: 200,
    }
    with settings(spark, {**NO_BROADCAST, **skew_conf}):
        joined_df = with_dimension_attributes(
            tables, FULL_STAR, ["owner_name"]
        ).checkpoint()
    assert (
        joined_df.where("owner_id <=> owner_name").count() == joined_df.count() == 6000
    )
    assert (
        joined_df.groupBy(F.spark_partition_id())
        .count()
        .where("count > 1200")
        .isEmpty()
    )
