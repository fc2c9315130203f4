"""Tests for the generic operators, compared against window functions and plain Python implementations."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.support import NO_BROADCAST_CONF, assert_same_rows, to_sorted_rows, settings
from wardflow.operators.graph import compute_bfs_depths, connected_components
from wardflow.operators.joins import LookupTable, lookup_join
from wardflow.operators.ordering import with_running_sums, with_previous_row
from wardflow.operators.versions import get_latest_records


@pytest.fixture(scope="module")
def uneven(spark):
    """Return a skewed DataFrame in which half the rows have a null key."""
    return spark.range(3000).selectExpr(
        "if(id % 2 = 0, NULL, id % 7) AS key", "id", "hash(id) % 100 AS amount"
    )


def test_running_sums_match_window_sums_across_partitions(uneven):
    window = Window.partitionBy("key")
    expected_df = uneven.withColumns(
        {
            "amount_before": F.sum("amount").over(window.orderBy(F.desc("id")))
            - F.col("amount"),
            "amount_total": F.sum("amount").over(window),
        }
    )
    assert_same_rows(
        with_running_sums(uneven, ["key"], [F.desc("id")], "amount"), expected_df
    )


def test_previous_row_matches_lag_across_partitions(uneven):
    actual_df = with_previous_row(uneven, ["key"], ["id"], "amount").withColumn(
        "previous", F.col("previous.amount")
    )
    previous = F.lag("amount").over(Window.partitionBy("key").orderBy("id"))
    assert_same_rows(actual_df, uneven.withColumn("previous", previous))


def test_latest_records_preserve_null_values_and_rank_null_versions_last(spark):
    df = spark.sql(
        "VALUES ('a', 1, 'old'), ('a', 2, NULL), ('a', NULL, 'undated'), ('b', NULL, 'only')"
    )
    actual_df = get_latest_records(
        df.toDF("key", "version", "value"), ["key"], ["version"], versions=F.count("*")
    )
    assert to_sorted_rows(actual_df) == [("a", 2, None, 3), ("b", None, "only", 1)]


def test_lookup_join_is_null_safe(spark):
    df = spark.sql("VALUES (1), (2), (NULL)")
    lookup_df = spark.sql("VALUES (1, 'one'), (NULL, 'none')")
    assert to_sorted_rows(lookup_join(df, lookup_df, ["col1"], "left")) == [
        (None, "none"),
        (1, "one"),
        (2, None),
    ]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_broadcast_and_salted_lookup_joins_return_same_rows(spark, uneven, how):
    lookup_df = spark.sql(
        "VALUES (NULL, 'hot'), (1, 'one'), (99, 'unused') AS names(key, name)"
    )
    expected = lookup_join(uneven, lookup_df, ["key"], how).toArrow()
    lookup_table = LookupTable(lookup_df, ["key"])
    assert_same_rows(lookup_table.join(uneven, how), expected)
    with settings(spark, NO_BROADCAST_CONF):
        assert_same_rows(lookup_table.join(uneven, how), expected)


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(1)
    chain = rng.sample(range(300), 300)
    edges = [
        *zip(chain, chain[1:]),
        *((599, leaf) for leaf in range(300, 599)),
        *((rng.randrange(600, 900), rng.randrange(600, 900)) for _ in range(200)),
    ]
    component_by_node = {node: {node} for edge in edges for node in edge}
    for a, b in edges:
        merged = component_by_node[a] | component_by_node[b]
        component_by_node.update(dict.fromkeys(merged, merged))
    expected = sorted(
        (node, min(nodes))
        for node, nodes in component_by_node.items()
        if node != min(nodes)
    )
    assert (
        to_sorted_rows(
            connected_components(spark.createDataFrame(edges, "a int, b int"))
        )
        == expected
    )


@pytest.mark.parametrize(
    "max_edges_per_task", [1000, 5], ids=["in tasks", "large graph by joins"]
)
def test_bfs_depths_equal_shortest_path_lengths(spark, max_edges_per_task):
    cycle_edges = [(1, node, (node + 1) % 13) for node in range(13)]
    edges = [
        *cycle_edges,
        (1, 0, 3),
        (1, 0, 3),
        (1, 20, 0),
        (2, 0, 7),
        (2, 7, 7),
        (4, 0, 1),
    ]
    actual_df = compute_bfs_depths(
        spark.createDataFrame(edges, "graph int, node int, target int"),
        spark.createDataFrame([(1, 0), (2, 0), (3, 0)], "graph int, node int"),
        max_edges_per_task,
    )
    cycle_depths = [(1, node, node if node < 3 else node - 2) for node in range(13)]
    assert to_sorted_rows(actual_df) == [*cycle_depths, (2, 0, 0), (2, 7, 1), (3, 0, 0)]
