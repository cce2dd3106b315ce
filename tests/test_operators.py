"""Tests that check generic operators against brute-force results and expected query plans."""

from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc

from tests.comparing import assert_same_rows, get_query_plan, to_records
from touchline.operators.components import connected_components
from touchline.operators.picking import top_n_per_key, keep_last_per_key
from touchline.operators.sequences import Sequences, latest, running_min, total
from touchline.operators.sizing import broadcast_if_small, split_hot
from touchline.operators.spans import top_n_covering_intervals
from touchline.workspace import pin_pass


@pytest.fixture
def lopsided(spark):
    """Return skewed data: key 0 holds two thirds of the rows and `value` has long runs of nulls."""
    return spark.range(90, numPartitions=3).selectExpr(
        "IF(id < 60, 0, id % 10 + 1) AS key",
        "id * 37 % 101 AS moment",
        "IF(moment BETWEEN 30 AND 70 OR moment < 9, NULL, id % 7 - 3) AS value",
    )


def test_split_hot_isolates_only_oversized_groups(lopsided, limits):
    assert split_hot(lopsided, ["key"])[1] is None
    limits(group_rows=3)
    regular_df, hot_df = split_hot(lopsided, ["key"])
    assert (regular_df.count(), hot_df.count()) == (30, 60)


@pytest.mark.parametrize("group_rows", [3, 16])
def test_split_sequences_match_unsplit_windows(lopsided, limits, group_rows):
    def compute_window_aggregates():
        return (
            Sequences.of(lopsided, ["key"], [desc("moment")])
            .recent(
                5,
                lambda window: {
                    "last_five": F.sum("value").over(window.rowsBetween(-5, -1))
                },
            )
            .running(
                sum=total("value"), least=running_min("value"), seen=latest("value")
            )
            .reorder(["moment"])
            .running(back=latest("value"))
            .rows()
        )

    expected = compute_window_aggregates().toArrow()
    limits(group_rows)
    assert_same_rows(
        compute_window_aggregates().select(expected.column_names), expected
    )


def test_lookup_is_broadcast_only_within_row_limit(lopsided, limits):
    lookup_df = lopsided.select("key").distinct()
    limits(group_rows=100, broadcast_rows=11)
    assert "BroadcastHashJoin" in get_query_plan(
        lopsided.join(broadcast_if_small(lookup_df), "key")
    )
    limits(group_rows=100, broadcast_rows=10)
    assert "Broadcast" not in get_query_plan(
        lopsided.join(broadcast_if_small(lookup_df), "key")
    )


def test_lookup_with_few_large_rows_is_not_broadcast(spark, lopsided):
    lookup_df = spark.range(9, numPartitions=3).selectExpr(
        "id AS key", "struct(repeat(id, 8000000)) s"
    )
    assert "Broadcast" not in get_query_plan(
        lopsided.join(broadcast_if_small(lookup_df), "key")
    )


def test_size_estimates_do_not_compound_across_iterations(spark):
    state_df = spark.range(100)
    for _ in range(4):
        state_df = pin_pass(state_df.join(state_df, "id")).rows
    assert "Statistics(sizeInBytes=800.0 B, rowCount=100)" in get_query_plan(
        state_df, "cost"
    )


def test_top_n_and_keep_last_reduce_groups_before_shuffle(lopsided):
    assert (
        "Partial"
        in get_query_plan(top_n_per_key(lopsided, ["key"], ["moment"], 2)).split(
            "Exchange"
        )[1]
    )
    latest_df = keep_last_per_key(lopsided, ["key"], ["moment"])
    assert "partial_max_by" in get_query_plan(latest_df).split("Exchange")[1]


def test_top_n_covering_intervals_matches_brute_force(spark):
    rng = Random(3)
    starts = [rng.randrange(3, 70) for _ in range(60)]
    intervals = [
        (n % 2, start, start + rng.randrange(40), n) for n, start in enumerate(starts)
    ]
    points = [(key, point) for key in range(3) for point in range(1, 115)]
    actual_df = top_n_covering_intervals(
        spark.createDataFrame(points, "key int, point long"),
        spark.createDataFrame(intervals, "key int, start long, stop long, merit int"),
        ["key"],
        col("merit"),
        3,
    )
    expected = []
    for key, point in points:
        covering_scores = [
            score
            for k, start, stop, score in intervals
            if k == key and start <= point < stop
        ]
        expected.append((key, point, covering_scores[::-1][:3]))
    assert sorted(map(tuple, actual_df.collect())) == expected


def test_connected_components_of_path_star_and_single_edge(spark):
    groups = [list(range(300)), list(range(1000, 1100)), [-5, 2**62]]
    edges = [
        *zip(groups[0], groups[0][1:]),
        *((1099, n) for n in groups[1][:-1]),
        tuple(groups[2]),
    ]
    edges_df = spark.createDataFrame(
        edges + [(b, a) for a, b in edges], "node long, neighbour long"
    )
    nodes_by_component: dict[int, list[int]] = {}
    for row in to_records(connected_components(edges_df)):
        nodes_by_component.setdefault(row["component"], []).append(row["node"])
    assert sorted(map(sorted, nodes_by_component.values())) == sorted(groups)
