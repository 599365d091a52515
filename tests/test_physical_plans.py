"""Test the physical plan properties that performance at scale depends on."""

import re

import pytest

from fareline.registry import get_all_queries

# The JVM does not JIT-compile methods whose bytecode exceeds this size.
JIT_LIMIT_BYTES = 8000


def get_final_plan(df, capsys) -> str:
    df.collect()
    df.explain()
    return capsys.readouterr().out.split("\n+- == Initial Plan ==")[0]


def test_clean_trips_splits_lines_once_without_hash_shuffle_or_python_udfs(
    spark, tiny_dir, capsys, set_conf
):
    set_conf("spark.sql.files.maxPartitionBytes", 1000)
    plan = get_final_plan(get_all_queries()["clean_trips"](spark, tiny_dir), capsys)
    assert plan.count("split(line") == 1
    assert "GreaterThan(line_no,1)" in plan
    assert not re.search("hashpartitioning|Python|Arrow", plan)


def test_single_input_split_is_parsed_in_parallel(spark, tiny_dir):
    records = get_all_queries()["clean_trips"](spark, tiny_dir)
    assert 2 * records.rdd.getNumPartitions() >= spark.sparkContext.defaultParallelism


@pytest.mark.parametrize(
    "name",
    [
        "clean_trips",
        "reconcile_landing_with_table",
        "trip_anomaly_scores",
        "fare_component_breakdown",
    ],
)
def test_codegen_for_wide_rows_stays_below_jit_limit(
    spark, tiny_dir, capsys, set_conf, name
):
    set_conf("spark.sql.adaptive.enabled", False)
    get_all_queries()[name](spark, tiny_dir).explain("codegen")
    assert (
        0
        < max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)))
        < JIT_LIMIT_BYTES
    )


@pytest.mark.parametrize(
    ("name", "columns"),
    [
        ("revenue_by_payment_type", "payment_type:bigint,total_amount:double"),
        ("daily_demand_change", "tpep_pickup_datetime:string"),
        ("weekday_hour_demand", "tpep_pickup_datetime:string"),
        ("busiest_sixty_minutes", "tpep_pickup_datetime:string"),
    ],
)
def test_reports_prune_columns_and_parse_once(spark, tiny_dir, capsys, name, columns):
    plan = get_final_plan(get_all_queries()[name](spark, tiny_dir), capsys)
    assert plan.count(f"ReadSchema: struct<{columns}>") == 1
    assert plan.count("RLIKE") <= 1
    assert "partial_count" in plan


@pytest.mark.parametrize(
    "name",
    [
        "approx_frequent_routes",
        "surge_periods",
        "pickup_hotspots_by_hour",
        "trip_speed_by_hour",
        "duplicate_file_check",
        "delivery_drift_check",
    ],
)
def test_reused_aggregate_is_computed_once(spark, tiny_dir, capsys, name):
    plan = get_final_plan(get_all_queries()[name](spark, tiny_dir), capsys)
    assert re.search(r"ReusedExchange .* Exchange hashpartitioning|ExistingRDD", plan)
    assert not re.search("Cartesian|NestedLoop", plan)
