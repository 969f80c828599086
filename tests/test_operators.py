"""Tests of the generic operators against pure-Python references, on both small-data and large-data code paths."""

import random
from collections import Counter
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from beaconframe.operators.activity import compute_activity_masks
from beaconframe.operators.as_of import totals_as_of
from beaconframe.operators.bootstrap import bootstrap_mean_interval
from beaconframe.operators.classifier import with_probability
from beaconframe.operators.components import find_component_roots
from beaconframe.operators.fixed_effects import fit_two_way_fixed_effects
from beaconframe.operators.matching import with_pair_ids
from beaconframe.operators.membership import MembershipFilter
from beaconframe.operators.raking import raking_weights
from beaconframe.operators.running import ranked_values
from beaconframe.operators.skew import HotKeys, Lookup, salted_join, with_group_totals
from beaconframe.operators.timeline import Timeline
from beaconframe.runtime import (
    BROADCAST_BYTES,
    HOT_KEY_ROWS,
    create_local_df,
    materialize,
    session_settings,
)
from tests.support.compare import assert_same_rows, collect_records
from tests.support.rows import NOON


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_standard_join(either_path, how):
    keys = ["hot"] * 40 + ["hot but unknown"] * 20 + [None] * 20 + ["cold", "unknown"]
    facts_df = create_local_df(
        either_path, [(key, 1) for key in keys], "key string, fact int"
    )
    lookup_df = create_local_df(
        either_path,
        [("hot", 1), ("cold", 2), ("unused", 3), (None, 4)],
        "key string, value int",
    )
    assert_same_rows(
        Lookup(lookup_df, "key").join(facts_df, how),
        facts_df.join(lookup_df, "key", how),
    )


def test_group_totals_support_composite_hot_keys(either_path):
    keys = [("hot", None)] * 20 + [("hot", "null"), (None, None)]
    df = create_local_df(
        either_path, [(key,) for key in keys], "key struct<one: string, two: string>"
    )
    assert_same_rows(
        with_group_totals(df, "key", F.count("*").alias("n")),
        [(key, keys.count(key)) for key in keys],
    )


@pytest.mark.parametrize(
    ("partitions", "detail"),
    [(64, "1"), (1, "id")],
    ids=["exact copies", "in one partition"],
)
def test_salting_distributes_hot_key_across_partitions(spark, partitions, detail):
    settings = {
        HOT_KEY_ROWS.key: 100,
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.enabled": False,
    }
    with session_settings(spark, settings):
        facts_df = spark.range(0, 6400, numPartitions=partitions).selectExpr(
            f"{detail} AS detail", "0L AS id", "map()"
        )
        assert_same_rows(
            spark.range(3).filter(HotKeys.find(facts_df, "id").include("id")), [(0,)]
        )
        partition_counts = (
            salted_join(facts_df, spark.range(3), "id")
            .groupBy(F.spark_partition_id())
            .count()
            .collect()
        )
    assert sum(row["count"] for row in partition_counts) == 6400
    assert max(row["count"] for row in partition_counts) <= 6400 / 2


def test_detects_thousands_of_hot_keys(spark):
    df = spark.range(9000).selectExpr("id % 5000 AS key")
    assert (
        spark.range(5000)
        .filter(HotKeys.find(df, "key", most_rows=1).include("id"))
        .count()
        == 4000
    )


@pytest.mark.parametrize(("limit", "most_strangers"), [(2**26, 0), (32 * 400, 300)])
def test_membership_filter_has_no_false_negatives_and_few_false_positives(
    spark, limit, most_strangers
):
    with session_settings(spark, {BROADCAST_BYTES.key: limit}):
        membership_filter = MembershipFilter(spark.range(2000), F.xxhash64("id"))
    candidate_ids = {
        row.id
        for row in membership_filter.candidates(
            spark.range(12_000), F.xxhash64("id")
        ).collect()
    }
    assert (
        set(range(2000)) <= candidate_ids
        and len(candidate_ids) <= 2000 + most_strangers
    )


def test_timeline_spans_time_slices_and_ignores_nulls(either_path):
    rng = random.Random(1)
    event_keys = {
        (rng.choice("hhhhhhab"), rng.randrange(90), rng.randrange(2)) for _ in range(70)
    }
    events = [
        (key, NOON + timedelta(minutes=m), tie, rng.choice([None, None, m]))
        for key, m, tie in sorted(event_keys)
    ]
    df = create_local_df(
        either_path, events, "key string, time timestamp, tie int, value int"
    )
    timeline = Timeline.of(df, "key", ["time", "tie"])
    actual = (
        timeline.greatest_before("before", F.col("value"))
        .least_after("after", F.col("value"))
        .events()
    )

    def get_values(rows, key):
        return [row[3] for row in rows if row[0] == key and row[3] is not None]

    expected = [
        (
            *event,
            max(get_values(events[:i], event[0]), default=None),
            min(get_values(events[i + 1 :], event[0]), default=None),
        )
        for i, event in enumerate(events)
    ]
    assert_same_rows(actual, expected)


def test_as_of_totals_use_latest_change_across_time_slices(either_path):
    rng = random.Random(4)

    def random_key_time():
        return rng.choice("hhhhhhhhhhhhhhab"), NOON + timedelta(
            minutes=5 * rng.randrange(40)
        )

    changes = {random_key_time(): rng.choice("xyz") for _ in range(12)}
    facts = [
        (*key_time, rng.choice([1, None]), rng.randrange(9))
        for key_time in [*changes, *(random_key_time() for _ in range(60))]
    ]
    facts += [facts[0]] * 30 + [("never changed", NOON, 1, 1)]
    expected = Counter()
    for key, time, group, amount in facts:
        latest = max(
            (
                key_time
                for key_time in changes
                if key_time[0] == key and key_time[1] <= time
            ),
            default=None,
        )
        expected[key, group, changes.get(latest)] += amount

    actual = totals_as_of(
        create_local_df(
            either_path, facts, "key string, time timestamp, group int, amount int"
        ),
        create_local_df(
            either_path,
            [(*key_time, value) for key_time, value in changes.items()],
            "key string, time timestamp, to string",
        ),
        key="key",
        time="time",
        value="to",
        by=["group"],
        sums=["amount"],
    )
    assert_same_rows(actual, [(*key, amount) for key, amount in expected.items()])


def test_activity_masks_span_blocks_including_pre_epoch_dates(spark):
    epoch_days = [-70, -33, -32, -1, 0, 0, 31, 32, 63, 200]
    epoch = date(1970, 1, 1)
    df = create_local_df(
        spark,
        [(None, epoch + timedelta(days=day)) for day in epoch_days],
        "key string, day date",
    )
    masks = {
        day: sum(2**offset for offset in range(32) if day - offset in epoch_days)
        for day in range(-70, 240)
    }
    expected = [
        (None, epoch + timedelta(days=day), mask) for day, mask in masks.items() if mask
    ]
    assert_same_rows(compute_activity_masks(df, ["key"]), expected)


def test_ranking_supports_null_groups_and_full_bigint_range(spark):
    values = [-(2**63), -70_000, -1, 0, 0, 0, 1, 10**6, 10**6 + 1, 2**63 - 2, 2**63 - 1]
    df = create_local_df(
        spark,
        [(key, value) for key in ("a", None) for value in values],
        "key string, value bigint",
    )
    actual = ranked_values(df, ["key"], "value").select(
        "key", "value", "copies", "below", "total"
    )
    expected = [
        (key, v, values.count(v), values.index(v), len(values))
        for key in ("a", None)
        for v in set(values)
    ]
    assert_same_rows(actual, expected)


def test_connected_components_of_chain_star_and_cycle(either_path):
    chain = random.Random(2).sample(range(200), 200)
    star = [(999, leaf) for leaf in range(300, 340)]
    edges = [
        *zip(chain, chain[1:]),
        *star,
        (500, 501),
        (501, 502),
        (502, 500),
        (501, 500),
        (600, 600),
    ]
    actual = find_component_roots(
        create_local_df(either_path, edges, "a int, b int"), "a", "b"
    )
    expected = [(node, 0) for node in range(1, 200)] + [
        (node, 300) for node in (*range(301, 340), 999)
    ]
    assert_same_rows(actual, [*expected, (501, 500), (502, 500)])


def test_connected_components_scale_to_long_chains(spark):
    chain_df = spark.range(10_000).selectExpr("id AS a", "id + 1 AS b")
    assert_same_rows(
        find_component_roots(chain_df, "a", "b").groupBy("root").count(), [(0, 10_000)]
    )


def test_raking_matches_both_population_marginals(spark):
    rng = random.Random(3)
    units = [
        (
            n,
            rng.choice(["a", "b", None]),
            rng.choice(["x", "y", ""]),
            rng.random() < 0.3,
        )
        for n in range(200)
    ]
    df = create_local_df(spark, units, "id int, one string, two string, chosen boolean")
    weighted = collect_records(raking_weights(df, "chosen", ["one", "two"], sweeps=25))
    for index, dimension in enumerate(["one", "two"], 1):
        for value, population in Counter(unit[index] for unit in units).items():
            assert sum(
                row["weight"] for row in weighted if row[dimension] == value
            ) == pytest.approx(population)


@pytest.mark.parametrize(
    ("starts", "expected"),
    [([2, 4, 9, 0], pytest.approx(1.5)), ([3, 3, 3, 3], None), ([0, 9, 0, 9], None)],
    ids=["staggered", "all on one day", "constant per unit"],
)
def test_fixed_effects_recover_true_effect_only_when_identifiable(
    spark, starts, expected
):
    panel = [
        (unit, day, day >= start, unit**2 + day % 3 + 1.5 * (day >= start))
        for unit, start in enumerate(starts)
        for day in range(6)
        if (unit + day) % 5
    ]
    df = create_local_df(
        spark, panel, "unit int, day int, treated boolean, response double"
    )
    fit = fit_two_way_fixed_effects(df, "unit", "day", "treated", ["response"])
    assert fit == ({"response": expected}, len(panel), sum(row[2] for row in panel))


def test_fixed_effects_recover_true_effect_over_thousands_of_days(spark):
    visits_df = spark.range(60_000).selectExpr(
        "if(id < 6000, 0, pmod(hash(id), 200)) AS unit", "id % 6000 AS day"
    )
    treatment_df = visits_df.distinct().withColumn(
        "treated", F.expr("day >= 40 * unit")
    )
    panel_df = treatment_df.withColumn(
        "response", F.expr("sqrt(unit) + sin(day) + day / 500 - 0.25D * int(treated)")
    )
    assert fit_two_way_fixed_effects(
        panel_df, "unit", "day", "treated", ["response"]
    ).effects == {"response": pytest.approx(-0.25)}


def test_bootstrap_is_deterministic_and_matches_analytic_proportion_interval(spark):
    df = spark.range(10_000).select((F.col("id") < 2000).cast("double").alias("value"))
    (interval,) = collect_records(bootstrap_mean_interval(df, "value"))
    assert_same_rows(bootstrap_mean_interval(df.repartition(3), "value"), [interval])
    half_width = 1.96 * np.sqrt(0.2 * 0.8 / 10_000)
    assert list(interval.values()) == pytest.approx(
        [10_000, 0.2, 0.2 - half_width, 0.2 + half_width], abs=0.001
    )


def test_matching_pairs_closest_scores_first_without_replacement(spark):
    scores = {
        True: [0.5] * 30 + [0.9, 0.1],
        False: [0.5] * 28 + [0.499, 0.52, 0.7, 0.1, 0.0],
    }
    units = [
        (f"{side}{n}", side, score)
        for side in scores
        for n, score in enumerate(scores[side])
    ]
    df = create_local_df(spark, units, "id string, side boolean, score double")
    members = F.sort_array(F.collect_list(F.struct("side", "score")))
    pairs = (
        with_pair_ids(df, "id", "side", "score")
        .groupBy("pair")
        .agg(members["score"].alias("scores"))
    )
    expected = [[0.5, 0.5]] * 28 + [
        [0.499, 0.5],
        [0.52, 0.5],
        [0.7, 0.9],
        [0.1, 0.1],
        [0.0],
    ]
    assert sorted(row.scores for row in pairs.collect()) == sorted(expected)


def test_matching_finds_exact_matches_among_near_zero_scores(spark):
    df = spark.range(1500).selectExpr(
        "id", "id < 300 AS side", "(1 + id % 1200) * 1e-7 AS score"
    )
    pairs = with_pair_ids(df, "id", "side", "score").dropna().groupBy("pair")
    assert_same_rows(
        pairs.agg(F.max("id") - F.min("id"), F.count("*")).drop("pair"),
        [(1200, 2)] * 300,
    )


def test_matching_pairs_all_units_of_smaller_group_across_levels(spark):
    df = spark.range(200).selectExpr(
        "id", "id >= 160 OR id % 40 = 0 AS side", "double(id) AS score"
    )
    pairs = (
        with_pair_ids(df, "id", "side", "score", level_units=20)
        .dropna()
        .groupBy("pair")
    )
    actual = pairs.agg(
        F.count_if("side"), F.count("*"), F.min_by("id", "side")
    ).collect()
    assert [tuple(row[1:3]) for row in actual] == [(1, 2)] * 44
    assert sorted(row[3] for row in actual) == [1, 41, 81, 118, 119, *range(121, 160)]


def test_matching_pairs_unmatched_units_outward_from_level_boundary(spark):
    units = [(0, False, 0.0), (1, False, 1.0), (2, True, 1.01), (3, True, 2.0)]
    df = create_local_df(spark, units, "id bigint, side boolean, score double")
    pairs = with_pair_ids(df, "id", "side", "score", level_units=2).groupBy("pair")
    assert_same_rows(
        pairs.agg(F.min("score"), F.max("score")).drop("pair"),
        [(1.0, 1.01), (0.0, 2.0)],
    )


@pytest.mark.parametrize("level_units", [25, 60])
def test_matching_across_levels_equals_brute_force_greedy_matching(spark, level_units):
    rng = random.Random(level_units)
    scores = [rng.random() for _ in range(200)]
    units = [
        (unit_id, rng.random() < score, score) for unit_id, score in enumerate(scores)
    ]
    candidates = [
        (abs(a - b), id_a, id_b)
        for id_a, x, a in units
        for id_b, y, b in units
        if x and not y
    ]
    expected, matched_ids = [], set()
    for _, *pair in sorted(candidates):
        if matched_ids.isdisjoint(pair):
            matched_ids.update(pair)
            expected.append(tuple(pair))
    df = create_local_df(spark, units, "id bigint, side boolean, score double")
    paired_df = with_pair_ids(df, "id", "side", "score", level_units)
    assert_same_rows(paired_df.drop("pair"), units)
    pairs = (
        paired_df.dropna()
        .groupBy("pair")
        .agg(F.max_by("id", "side"), F.min_by("id", "side"))
    )
    assert_same_rows(pairs.drop("pair"), expected)


def test_classifier_fits_on_training_rows_only(spark):
    examples = [(float(x), "seen", x > 0, True) for x in (-2, -1, 1, 2)] * 10
    held_out = [(2.0, category, False, False) for category in ("unseen", None)] * 50
    df = create_local_df(
        spark,
        examples + held_out,
        "x double, category string, outcome boolean, learn boolean",
    )
    options = {"outcome": "outcome", "numeric": ["x"], "categorical": ["category"]}
    scored_df = with_probability(
        df.filter("NOT learn"), "chance", training=df.filter("learn"), **options
    )
    assert all(0.9 < row.chance < 1 for row in scored_df.collect())
    single_class_scored_df = with_probability(
        df, "chance", training=df.filter("NOT learn"), **options
    )
    assert {row.chance for row in single_class_scored_df.collect()} == {1 / 102}


def test_classifier_scores_are_unchanged_after_session_observes_metrics(spark):
    examples = [(float(x), "seen", x > 0) for x in (-2, -1, 1, 2)] * 10
    # Materialize the input: a local relation would be scored without serializing the model to any task.
    df = materialize(
        create_local_df(
            spark.newSession(), examples, "x double, category string, outcome boolean"
        )
    )
    options = {
        "training": df,
        "outcome": "outcome",
        "numeric": ["x"],
        "categorical": ["category"],
    }
    baseline_rows = with_probability(df, "chance", **options).collect()
    assert all((row.chance > 0.5) == row.outcome for row in baseline_rows)

    df.observe(Observation(), F.count("*")).collect()
    assert_same_rows(with_probability(df, "chance", **options), baseline_rows)
