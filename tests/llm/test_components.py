import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from fareline.llm import components
from fareline.llm.components import connected_components, merge_components

EDGES_SCHEMA = "a long, b long"


def get_component_bounds_and_sizes(labels: DataFrame) -> list[tuple]:
    component_stats = labels.groupBy("label").agg(
        F.min("node"), F.max("node"), count("*")
    )
    return sorted(row[1:] for row in component_stats.collect())


@pytest.mark.parametrize("links_at_once", [8, components.LINKS_AT_ONCE])
def test_finds_components_of_chain_star_and_pair(
    spark, set_conf, monkeypatch, links_at_once
):
    monkeypatch.setattr(components, "LINKS_AT_ONCE", links_at_once)
    set_conf("spark.sql.execution.arrow.maxRecordsPerBatch", 4)
    chain = [(n, n + 1) for n in range(150)]
    star = [(1000, n) for n in range(1001, 1100)]
    edges = spark.createDataFrame(
        [*chain, *star, (-5, -6), (-6, -5), (7000, 7000)], EDGES_SCHEMA
    )
    expected = [(-6, -5, 2), (0, 150, 151), (1000, 1099, 100), (7000, 7000, 1)]
    assert get_component_bounds_and_sizes(connected_components(edges)) == expected


def test_new_edges_merge_components_and_add_nodes(spark):
    labels = spark.createDataFrame(
        [(1, 2), (2, 2), (3, 3), (4, 3), (8, 8), (9, 8)], "node long, label long"
    )
    edges = spark.createDataFrame([(1, 4), (4, 5), (8, 9), (20, 21)], EDGES_SCHEMA)
    assert get_component_bounds_and_sizes(merge_components(labels, edges)) == [
        (1, 5, 5),
        (8, 9, 2),
        (20, 21, 2),
    ]
    assert get_component_bounds_and_sizes(merge_components(labels, edges.limit(0))) == [
        (1, 2, 2),
        (3, 4, 2),
        (8, 9, 2),
    ]
