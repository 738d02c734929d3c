"""Test the distributed operators against brute-force references on skewed data."""

import random
from collections import Counter
from functools import reduce

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    desc,
    floor,
    levenshtein,
    lit,
    rank,
    sort_array,
    spark_partition_id,
    struct,
)

from loanloom.operators.components import connected_components
from loanloom.operators.fingerprint import ordered_fingerprint, has_same_rows
from loanloom.operators.joins import join_next_event, join_as_of
from loanloom.operators.keyed import keep_latest_per_key, upsert
from loanloom.operators.ordering import (
    group_sum,
    max_before,
    sort_with_row_number,
    sum_before,
    with_rank,
    with_running_aggregates,
)
from loanloom.operators.spelling import find_closest_matches
from loanloom.operators.star import JoinSide, star_join
from loanloom.sources.schemas import create_literal_df
from tests.comparing import values
from tests.conditions import get_query_plan

pytestmark = pytest.mark.usefixtures("many_partitions")


@pytest.fixture
def skewed(spark):
    """Return skewed rows: half have team 'hot', some a null team, and a third share one value."""
    return spark.range(0, 3000, numPartitions=8).selectExpr(
        "id",
        "CASE WHEN id % 2 = 0 THEN 'hot' WHEN id % 7 > 0 THEN string(id % 7) END AS team",
        "CASE WHEN id % 3 = 0 THEN 5 WHEN id % 11 > 0 THEN hash(id) % 50 END AS value",
    )


@pytest.mark.parametrize("natural_slices", [False, True])
def test_running_aggregates_match_window_functions(skewed, natural_slices):
    value = col("value")
    aggregates = {
        "sum": sum_before(value),
        "max": max_before(value),
        "all": group_sum(value),
    }
    slice_by = floor(col("id") / 100) if natural_slices else None
    team_window = Window.partitionBy("team")
    preceding_window = team_window.orderBy("id").rowsBetween(
        Window.unboundedPreceding, -1
    )
    expected_df = skewed.select(
        "*",
        coalesce(F.sum(value).over(preceding_window), lit(0)),
        F.max(value).over(preceding_window),
        F.sum(value).over(team_window),
    )
    assert values(
        with_running_aggregates(skewed, ["team"], ["id"], aggregates, slice_by)
    ) == values(expected_df)


def test_ties_share_rank_across_partitions(skewed):
    expected_df = skewed.withColumn("rank", rank().over(Window.orderBy("value")))
    assert values(with_rank(skewed, col("value"), "rank")) == values(expected_df)


def test_sort_numbers_rows_per_group_and_distributes_hot_key(skewed):
    numbered_df = sort_with_row_number(skewed.dropna(), "team", [desc("value")], "line")
    rows = numbered_df.withColumn("task", spark_partition_id()).collect()
    for team, size in Counter(row.team for row in rows).items():
        team_rows = sorted(
            (row for row in rows if row.team == team),
            key=lambda row: (row.task, row.line),
        )
        assert [row.line for row in team_rows] == list(range(1, size + 1))
        assert [row.value for row in team_rows] == sorted(
            (row.value for row in team_rows), reverse=True
        )
    assert max(Counter(row.task for row in rows).values()) < len(rows) / 5


def test_star_join_distributes_hot_and_null_keys_and_matches_plain_join(
    spark, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    fact_df = spark.range(0, 300_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 'hot', string(id % 997)) AS a",
        "if(id % 3 = 1, NULL, string(id % 991)) AS b",
    )
    dimension_df = spark.range(-2, 900).selectExpr(
        "if(id < 0, 'hot', string(id)) AS key", "id"
    )
    sides = [
        JoinSide(dimension_df.toDF("a", "x"), "a"),
        JoinSide(dimension_df.toDF("b", "y"), "b", "left"),
        JoinSide(dimension_df.filter("id > 5").toDF("a", "z"), "a", "left"),
    ]
    for selected_sides in (sides[:1], sides):
        joined_df = star_join(fact_df, *selected_sides)
        expected_df = reduce(lambda acc, side: acc.join(*side), selected_sides, fact_df)
        assert sorted(joined_df.columns) == sorted(
            expected_df.columns
        ) and has_same_rows(joined_df, expected_df)
        partition_sizes = values(
            joined_df.groupBy(spark_partition_id()).count(), "count"
        )
        assert max(partition_sizes) < sum(partition_sizes) / 4


def test_latest_per_key_ranks_nulls_lowest_and_upsert_prefers_updates_on_ties(spark):
    schema = "key string, time int, value string"
    existing_df = create_literal_df(
        spark, [("a", 1, "old"), ("b", 5, "old"), ("c", None, "old")], schema
    )
    updates_df = create_literal_df(
        spark, [("a", 1, "new"), ("b", 4, "new"), ("c", 0, None)], schema
    )
    assert values(upsert(existing_df, updates_df, ["key"], ["time"])) == [
        ("a", 1, "new"),
        ("b", 5, "old"),
        ("c", 0, None),
    ]
    assert values(keep_latest_per_key(existing_df, ["value"], ["time"]), "key") == ["b"]


def test_as_of_joins_handle_boundary_timestamps(spark):
    left_df = create_literal_df(
        spark,
        [("a", 1), ("a", 2), ("a", 2), ("a", 9), ("a", None), ("b", 5)],
        "k string, t int",
    )
    events_df = create_literal_df(
        spark,
        [("a", 2, "x"), ("a", 4, None), (None, 1, "y")],
        "k string, at int, v string",
    )
    assert values(join_as_of(left_df, events_df, "k", "t", "at")) == [
        ("a", None, None, None),
        ("a", 1, None, None),
        ("a", 2, 2, "x"),
        ("a", 2, 2, "x"),
        ("a", 9, 4, None),
        ("b", 5, None, None),
    ]
    assert values(join_next_event(left_df, events_df, "k", "t", "at"), "t", "at") == [
        (None, None),
        (1, 2),
        (2, 4),
        (2, 4),
        (5, None),
        (9, None),
    ]


def test_fingerprints_match_only_for_identical_contents(spark):
    contents = [
        [["a"], ["b"]],
        [["b"], ["a"]],
        [["a", "b"]],
        [["ab"]],
        [["a"], ["a"]],
        [["b"], ["b"]],
        [["a"]],
        [["a"], []],
        [["a", None]],
        [["a", ""]],
        [[None, "a"]],
        [["A"]],
        [["a "]],
    ]
    rows = [
        (copy_id, content_id, line, cells)
        for copy_id in (0, 1)
        for content_id, content in enumerate(contents)
        for line, cells in enumerate(content)
    ]
    cells_df = create_literal_df(
        spark, rows, "copy int, number int, line int, cells array<string>"
    )
    digest = ordered_fingerprint(col("line"), col("cells")).alias("digest")
    digests = values(
        cells_df.repartition(5).groupBy("copy", "number").agg(digest),
        "number",
        "digest",
    )
    assert len(set(digests)) == len({digest for _, digest in digests}) == len(contents)


def test_has_same_rows_compares_duplicate_counts(spark):
    def create_int_df(*numbers):
        return create_literal_df(spark, [(n,) for n in numbers], "n int")

    assert has_same_rows(create_int_df(1, None, 1), create_int_df(None, 1, 1))
    assert not has_same_rows(create_int_df(1, 2, 2), create_int_df(1, 1, 2))


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(5)
    nodes = rng.sample(range(10_000), 3000)
    edges = [
        *zip(nodes[:600], nodes[1:601]),
        *((nodes[700], node) for node in nodes[700:1700]),
    ]
    edges += [
        (rng.choice(nodes[1700:]), rng.choice(nodes[1700:])) for _ in range(600)
    ] * 2

    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components[a] |= components[b]
            components.update(dict.fromkeys(components[b], components[a]))

    components_df = connected_components(spark.createDataFrame(edges, "a int, b int"))
    members_df = components_df.groupBy("component").agg(
        sort_array(collect_list("node")).alias("nodes")
    )
    expected = {
        tuple(sorted(component))
        for component in components.values()
        if len(component) > 1
    }
    assert sorted(map(tuple, values(members_df, "nodes"))) == sorted(expected)


def test_fuzzy_matching_equals_brute_force_across_string_lengths(spark):
    rng = random.Random(3)

    def add_typos(text: str) -> str:
        for _ in range(rng.randrange(5)):
            pos = rng.randrange(len(text) + 1)
            text = (
                text[:pos]
                + rng.choice(["", "A", "ñ", "😀"])
                + text[pos + rng.randrange(2) :]
            )
        return text

    lengths = [1, 2, 3, 5, 12, 30, *range(45, 53), 99, 400] * 3
    candidates = {"".join(rng.choices("ABñ 😀", k=length)) for length in lengths}
    queries = {add_typos(text) for text in sorted(candidates) * 12}
    queries_df = spark.createDataFrame([(text,) for text in queries], "typed string")
    candidates_df = spark.createDataFrame(
        [(text,) for text in candidates], "candidate string"
    )

    distance = levenshtein("typed", "candidate").alias("distance")
    expected_df = (
        queries_df.join(candidates_df, distance <= 2)
        .groupBy("typed")
        .agg(F.min(struct(distance, "candidate")).alias("best"))
        .select("typed", "best.candidate", "best.distance")
    )
    matches = values(find_closest_matches(queries_df, candidates_df))
    assert matches == values(expected_df)
    assert {distance for *_, distance in matches} == {0, 1, 2} and len(matches) < len(
        queries
    )


def test_fuzzy_matching_does_not_broadcast_signatures_of_small_input(spark):
    names_df = spark.range(3).selectExpr("repeat(string(id), 30) AS candidate")
    matches_df = find_closest_matches(
        names_df.selectExpr("concat(candidate, 'x') AS typed"), names_df
    )
    assert sorted(matches_df.collect()) == [(n * 30 + "x", n * 30, 1) for n in "012"]
    assert "Broadcast" not in get_query_plan(matches_df)
