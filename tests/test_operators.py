"""Compare operators with brute-force results, with hot keys split as they would be in a large table."""

import operator
import random
from collections import Counter, defaultdict
from itertools import accumulate, combinations, product

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.support.checks import (
    assert_same_rows,
    get_query_plan,
    collect_rows,
    settings,
)
from wardtally.operators import skew
from wardtally.operators.asof import with_nearest_event
from wardtally.operators.components import connected_components
from wardtally.operators.near_match import one_edit_candidates
from wardtally.operators.quantiles import exact_quantiles
from wardtally.operators.raking import rake
from wardtally.operators.ranking import top_k
from wardtally.operators.tally import tally
from wardtally.operators.timeline import Timeline
from wardtally.sources.readers import read_table
from wardtally.sources.schemas import ENCOUNTERS

pytestmark = pytest.mark.usefixtures("as_if_large")


def table(spark, names, rows):
    return spark.createDataFrame(
        pa.table(list(map(list, zip(*rows))), names=names.split())
    )


def create_skewed_df(spark, num_rows=60_000):
    """Create a DataFrame in which a third of the rows share the same key and timestamp."""
    return spark.range(num_rows, numPartitions=8).selectExpr(
        "string(id) AS id",
        "if(id % 3 = 0, 'hot', string(id % 5000)) AS key",
        "TIMESTAMP_NTZ '2021-03-14 02:30:00.5' + make_dt_interval(0, int(id % 3 * id)) AS moment",
    )


@pytest.mark.parametrize(("seed", "copies_of_one_row"), [(0, 0), (1, 0), (2, 700)])
def test_timeline_scans_match_sequential_loop(spark, seed, copies_of_one_row):
    rng = random.Random(seed)
    rows = [
        (
            rng.choice(["hot", "hot", None, f"k{rng.randrange(40)}"]),
            rng.randrange(6),
            n,
            rng.randrange(-5, 6),
        )
        for n in range(1500)
    ]
    expected, totals, last_mark = [], Counter(), {}
    for key, _, n, value in sorted(rows, key=lambda row: row[1:3]):
        totals[key] += value
        expected.append((n, last_mark.get(key), totals[key]))
        # There are fewer non-null marks than slices, so they must be forward-filled across all-null slices.
        if n % 97 == 0:
            last_mark[key] = n
    rows_with_duplicates = rows + rows[::3] + rows[:1] * copies_of_one_row
    timeline = Timeline.of(
        table(spark, "key time n value", rows_with_duplicates), ["key"], ["time", "n"]
    )
    assert timeline.hot and timeline.hot.has_hot_copies == bool(copies_of_one_row)
    result = timeline.previous(
        mark=F.when(F.col("n") % 97 == 0, F.col("n"))
    ).running_total(total=F.col("value"))
    assert_same_rows(collect_rows(result.rows().select("n", "mark", "total")), expected)


def test_timeline_without_keys_numbers_rows_globally(spark):
    numbered = (
        Timeline.of(spark.range(5000), [], ["id"]).running_total(place=F.lit(1)).rows()
    )
    assert numbered.where("place = id + 1").count() == 5000


def test_hot_key_is_sliced_evenly_with_tied_timestamps(spark):
    sliced = Timeline.of(create_skewed_df(spark), ["key"], ["moment", "id"]).frame
    assert (
        sliced.groupBy("key", "_slice").count().agg(F.max("count")).first()[0]
        < 60_000 / 25
    )


def test_hot_key_detection_limits_number_of_split_points(spark):
    small, large = (
        skew.HotKeys.find(create_skewed_df(spark, num_rows), ["key"])
        for num_rows in (20_000, 2_000_000)
    )
    assert 10 < len(small.cuts) < 32 and 10 < len(large.cuts) < 32
    assert not skew.HotKeys.find(create_skewed_df(spark), ["id"])


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_join_matches_regular_join(spark, how):
    facts = create_skewed_df(spark, 3000).selectExpr(
        "id", "if(int(id) % 4 = 1, NULL, key) AS key"
    )
    dimension = table(
        spark, "key label", [("hot", "a"), ("7", "b"), ("unused", "c"), (None, "d")]
    )
    result = skew.skew_join(facts, dimension, ["key"], how)
    assert_same_rows(
        collect_rows(result), collect_rows(facts.join(dimension, "key", how))
    )


def test_skew_join_distributes_hot_key_across_partitions(spark):
    facts = create_skewed_df(spark)
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        joined = skew.skew_join(facts, facts.select("key").distinct(), ["key"])
        partition_sizes = (
            joined.select(F.spark_partition_id().alias("task")).groupBy("task").count()
        )
        assert partition_sizes.agg(F.max("count")).first()[0] < 60_000 / 5


@pytest.mark.parametrize(
    ("limit", "broadcast"),
    [("10MB", True), ("1k", False), ("2000", False), ("-1", False)],
)
def test_lookup_join_broadcasts_only_below_size_threshold(spark, limit, broadcast):
    facts = create_skewed_df(spark, 3000)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": limit}):
        joined = skew.lookup_join(facts, facts.select("key"), ["key"])
        assert ("SortMergeJoin" not in get_query_plan(joined)) == broadcast
        assert joined.count() == 3000


@pytest.mark.parametrize(
    ("relation", "holds", "nearest"),
    [
        ("<", operator.lt, max),
        ("<=", operator.le, max),
        (">=", operator.ge, min),
        (">", operator.gt, min),
    ],
)
def test_asof_join_excludes_self_matches(spark, awkward, relation, holds, nearest):
    visits = read_table(spark, awkward, ENCOUNTERS).select(
        "id", "patient", "start", "stop"
    )
    distinct_rows = {row for row in collect_rows(visits) if row[1] is not None}
    expected = []
    for visit_id, patient, start, stop in distinct_rows:
        if stop is not None:
            candidates = [
                row[2]
                for row in distinct_rows
                if row[1] == patient and row[0] != visit_id and row[2]
            ]
            nearest_start = nearest(
                (candidate for candidate in candidates if holds(candidate, stop)),
                default=None,
            )
            expected.append((visit_id, patient, start, stop, nearest_start))
    assert_same_rows(
        collect_rows(
            with_nearest_event(visits, "found", F.col("start"), relation, F.col("stop"))
        ),
        expected,
    )


def test_exact_quantiles_match_sorting(spark):
    rng = random.Random(0)
    rows = [
        (
            rng.choice(["a", "a", None, f"k{rng.randrange(60)}"]),
            rng.choice([0, -9, 10**12]) + rng.randrange(20),
        )
        for _ in range(2000)
    ]
    groups = defaultdict(list)
    for key, value in sorted(rows, key=lambda row: row[1]):
        groups[key].append(value)
    expected = []
    for (key, values), percent in product(groups.items(), [1, 50, 99, 100]):
        rank = -(-percent * len(values) // 100)
        sums = list(accumulate(values))
        expected.append(
            (
                key,
                percent,
                len(values),
                rank,
                values[rank - 1],
                sums[rank - 1],
                sums[-1],
            )
        )
    result = exact_quantiles(
        table(spark, "key value", [*rows, ("a", None)]),
        ["key"],
        "value",
        [1, 50, 99, 100],
    )
    assert Counter(collect_rows(result)) == Counter(expected)


@pytest.mark.parametrize("k", [3, 1500])
def test_top_k_returns_first_k_rows_per_group(spark, k):
    df = spark.range(4000).withColumn("big", F.col("id") >= 2)
    result = collect_rows(top_k(df, ["big"], [F.desc("id")], k, "place"))
    assert_same_rows(
        result,
        [(1, False, 1), (0, False, 2), *((4000 - n, True, n) for n in range(1, k + 1))],
    )


def test_one_edit_candidates_match_brute_force(spark):
    words = [
        "".join(letters)
        for size in range(5)
        for letters in product("ab😀", repeat=size)
    ]

    def is_one_edit_apart(shorter, longer):
        if len(shorter) == len(longer):
            return sum(x != y for x, y in zip(shorter, longer)) == 1
        return any(longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer)))

    expected = [
        tuple(sorted(pair))
        for pair in combinations(words, 2)
        if is_one_edit_apart(*pair)
    ]
    df = table(spark, "word block", [(word, 1) for word in words] + [("c", 2)])
    assert_same_rows(
        collect_rows(
            one_edit_candidates(df, F.col("word"), F.col("word"), F.col("block"))
        ),
        expected,
    )


def test_connected_components_handles_graph_above_in_memory_limit(spark):
    groups = {
        kind: [f"{kind}{n:04d}" for n in range(size)]
        for kind, size in {"c": 600, "r": 40, "s": 300}.items()
    }
    edges = [
        *zip(groups["c"], groups["c"][1:]),
        *zip(groups["r"], groups["r"][1:] + groups["r"][:1]),
    ]
    edges += [(node, "s0150") for node in groups["s"]] + [
        ("x", "y"),
        ("y", "x"),
        ("z", "z"),
    ]
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "16"}):
        labels = collect_rows(
            connected_components(table(spark, "a b", edges), edges_in_memory=16)
        )
    members = defaultdict(list)
    for node, component in sorted(labels):
        members[component].append(node)
    assert sorted(members.values()) == [*groups.values(), ["x", "y"], ["z"]]


def test_raking_matches_overall_marginals_in_every_group(spark):
    rng = random.Random(0)
    cells = [
        (*cell, rng.randrange(1, 90))
        for cell in product(["g", None], ["x", "y", None], [1, 2])
    ]
    weighted = rake(
        table(spark, "group kind size cases", cells),
        "group",
        ["kind", "size"],
        "cases",
        15,
    )
    fitted = weighted.fillna("null").toPandas()
    for (_, group), covariate in product(fitted.groupby("group"), ["kind", "size"]):
        expected = fitted.groupby(covariate).cases.sum() / fitted.cases.sum()
        actual = group.groupby(covariate).weight.sum() / group.weight.sum()
        assert list(actual) == pytest.approx(list(expected))


def test_tally_rollup_matches_direct_aggregation(spark, awkward):
    encounters = read_table(spark, awkward, ENCOUNTERS)
    rolled_up = tally(tally(encounters, "payer", "description"), "payer")
    assert_same_rows(collect_rows(rolled_up), collect_rows(tally(encounters, "payer")))
