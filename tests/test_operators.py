"""Compare distributed operators with brute-force results on groups spanning several partitions."""

from __future__ import annotations

import itertools
import random
import statistics
from decimal import Decimal
from fractions import Fraction

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, desc, expr, lit, spark_partition_id

from duebook.operators import frames, running
from duebook.operators.bitmaps import bitmap_might_contain
from duebook.operators.graphs import connected_components, find_hierarchy_roots
from duebook.operators.medians import compute_lower_medians
from duebook.operators.running import WindowFrame
from duebook.operators.similarity import find_similar_sets
from tests.support import collect_tuples


def create_df(spark, columns: str, rows):
    return spark.createDataFrame(
        pa.table(dict(zip(columns.split(), map(list, zip(*rows)))))
    )


@pytest.fixture(scope="module")
def skewed_rows():
    """Return rows with a hot group key, a null group key and long runs of null values."""
    rng = random.Random(5)
    groups = ["hot"] * 12 + [None] * 5 + ["a", "b", "z"]
    return [
        (
            rng.choice(groups),
            position,
            None if 60 < position < 290 else rng.choice([None, *range(-5, 9)]),
        )
        for position in range(400)
    ]


@pytest.mark.parametrize("over", list(WindowFrame))
def test_running_aggregates(spread_spark, skewed_rows, over):
    value = col("value")
    aggregates = {
        "sum": running.running_sum(value, over),
        "min": running.running_min(value, over),
    }
    if over is not WindowFrame.ALL:
        aggregates["nearest"] = running.nearest(value, over)
    df = create_df(spread_spark, "group place value", skewed_rows)
    result = running.with_running_aggregates(
        df, ["group"], ["place"], **aggregates
    ).collect()
    assert len(result) == len(skewed_rows)
    for row in result:
        frame_rows = {
            WindowFrame.THROUGH: skewed_rows[: row.place + 1],
            WindowFrame.BEFORE: skewed_rows[: row.place],
            WindowFrame.AFTER: skewed_rows[: row.place : -1],
            WindowFrame.ALL: skewed_rows,
        }[over]
        values = [
            value
            for group, _, value in frame_rows
            if group == row.group and value is not None
        ]
        expected = (
            {"sum": sum(values), "min": min(values), "nearest": values[-1]}
            if values
            else {}
        )
        assert [row[name] for name in aggregates] == [
            expected.get(name) for name in aggregates
        ]


def test_single_group_is_distributed_across_all_partitions(spread_spark, monkeypatch):
    pinned_dfs = []
    monkeypatch.setattr(
        running, "pin", lambda df: pinned_dfs.append(frames.pin(df)) or pinned_dfs[-1]
    )
    df = spread_spark.range(4000).withColumn("group", lit(1))
    numbered_df = running.with_running_aggregates(
        df, ["group"], [desc("id")], number=running.row_number()
    )
    assert numbered_df.filter("number + id = 4000").count() == 4000
    partition_sizes = [
        row["count"]
        for row in pinned_dfs[0].groupBy(spark_partition_id()).count().collect()
    ]
    assert len(partition_sizes) == 4 and max(partition_sizes) < 1500


def test_lower_medians(spread_spark, skewed_rows):
    values_by_group = {}
    for group, _, value in skewed_rows:
        values_by_group.setdefault(group, []).extend([] if value is None else [value])
    df = create_df(spread_spark, "group place value", skewed_rows)
    assert dict(
        collect_tuples(
            compute_lower_medians(df, ["group"], col("value"), "median", min_rows=8)
        )
    ) == {
        group: statistics.median_low(values)
        for group, values in values_by_group.items()
        if len(values) >= 8
    }


def test_connected_components_of_chains_stars_cycles_and_self_loops(spread_spark):
    nodes = random.Random(3).sample(range(10_000), 1700)
    chain = nodes[:1000]
    star = nodes[1000:1600]
    cycle = nodes[1600:1699]
    singleton = nodes[1699]
    pairs = [*itertools.pairwise(chain), *((leaf, star[0]) for leaf in star[1:])]
    pairs += [
        *itertools.pairwise([*cycle, cycle[0]]),
        (singleton, singleton),
        (cycle[1], cycle[0]),
    ]
    edges = [("x", *pair) for pair in pairs] + [("y", chain[0], star[0])]
    components = {}
    for row in connected_components(
        create_df(spread_spark, "scope a b", edges), ["scope"]
    ).collect():
        components.setdefault((row.scope, row.component), []).append(row.node)
    expected = [chain, star, cycle, [singleton], [chain[0], star[0]]]
    assert sorted(map(sorted, components.values())) == sorted(map(sorted, expected))


def test_finds_roots_of_deep_and_cyclic_hierarchies(spread_spark):
    rng = random.Random(4)
    parents = {node: node + 1 for node in range(600)}
    parents.update({299: 150, 599: 9999, 600: None, 601: 601})
    parents.update({node: rng.randrange(550, 900) for node in range(602, 900)})

    def find_root(node):
        path = [node]
        while (parent := parents[path[-1]]) in parents and parent not in path:
            path.append(parent)
        return min(path[path.index(parent) :]) if parent in path else path[-1]

    roots_df = find_hierarchy_roots(
        create_df(spread_spark, "node parent", parents.items())
    )
    assert sorted(collect_tuples(roots_df)) == [
        (node, find_root(node)) for node in parents
    ]


@pytest.mark.parametrize("threshold", ["0.51", "0.7", "1"])
def test_similar_sets_match_brute_force_jaccard_at_any_set_size(
    spread_spark, threshold
):
    rng = random.Random(6)
    sets = []
    for size in [*range(1, 12), 22, 23, 31, 32, 33, 45, 46, 63, 64, 90, 200]:
        base_tokens = rng.sample(range(400), size)
        for _ in range(8):
            sampled_tokens = rng.sample(
                base_tokens, size - rng.randint(0, size * 2 // 5)
            )
            sets.append(
                {*sampled_tokens, *rng.sample(range(400), rng.randint(0, size // 5))}
            )
    expected = [
        (a, b, len(set_a & set_b) / len(set_a | set_b))
        for (a, set_a), (b, set_b) in itertools.combinations(enumerate(sets), 2)
        if Fraction(len(set_a & set_b), len(set_a | set_b)) >= Fraction(threshold)
    ]
    df = create_df(spread_spark, "key tokens", enumerate(map(list, sets)))
    assert (
        sorted(collect_tuples(find_similar_sets(df, [], Decimal(threshold))))
        == expected
    )


def test_only_small_lookups_are_broadcast(spark):
    def create_df_without_stats(n_rows):
        return spark.sparkContext.range(n_rows, numSlices=1).toDF("bigint")

    for small_df in (spark.range(10), create_df_without_stats(10)):
        assert frames.broadcast_if_small(small_df) is not small_df
    for large_df in (
        spark.range(10**9),
        create_df_without_stats(frames.MAX_BROADCAST_ROWS + 1),
    ):
        assert frames.broadcast_if_small(large_df) is large_df


def test_bitmap_filter_has_no_false_negatives_and_few_false_positives(spark):
    keys_df = spark.range(0, 100_000, 20)
    df = spark.range(100_000)
    filtered_df = df.filter(bitmap_might_contain(keys_df, n_bytes=20_000))
    true_positives, false_positives = filtered_df.selectExpr(
        "count_if(id % 20 = 0)", "count_if(id % 20 > 0)"
    ).first()
    assert true_positives == 5000 and false_positives < 4000
    assert df.filter(
        bitmap_might_contain(keys_df.filter("id < 0"), n_bytes=0)
    ).isEmpty()


def test_fills_missing_steps(spark):
    df = create_df(spark, "key step value", [("a", 1, 5), ("a", 9, 6), ("b", 2, 7)])
    filled_df = frames.fill_missing_steps(
        df.withColumn("step", expr("int(step)")), ["key"], "step", range(1, 3)
    )
    assert set(collect_tuples(filled_df)) == {
        ("a", 1, 5),
        ("a", 2, None),
        ("b", 1, None),
        ("b", 2, 7),
    }


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_skew_join_splits_hot_key_between_aggregations_on_join_key(spark, capsys, how):
    session = spark.newSession()
    for name, value in {
        "autoBroadcastJoinThreshold": "-1",
        "adaptive.forceOptimizeSkewedJoin": "false",
        "adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "adaptive.advisoryPartitionSizeInBytes": "1k",
    }.items():
        session.conf.set(f"spark.sql.{name}", value)
    df = session.range(0, 50_000, 1, 8).selectExpr(
        "id", "nullif(if(id % 50 = 0, id, 1), 0) AS key"
    )
    counts_df = df.groupBy("key").count()
    totals_df = frames.join_skewed(df, counts_df, ["key"], how).groupBy("key").sum("id")
    assert set(totals_df.collect()) == set(
        df.join(counts_df, "key", how).groupBy("key").sum("id").collect()
    )
    totals_df.explain()
    assert "skew=true" in capsys.readouterr().out
