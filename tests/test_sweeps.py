"""Compare jobs that replace range joins with running sums against brute-force implementations."""

from datetime import date, timedelta
from random import Random
from statistics import fmean

from pyspark.sql import functions as F

from beaconframe.plans.experiment.effects import estimate_diff_in_diff
from beaconframe.plans.profile.enrollment import extract_search_events
from beaconframe.runtime import create_local_df
from beaconframe.streaming.confirmations import MATCH_WINDOW_MICROS, count_confirmations
from tests.support.compare import assert_same_rows
from tests.support.rows import addon_ping, experiment_ping, frame, session


def _day_from_offset(offset):
    return f"{date(2017, 1, 10) + timedelta(offset):%Y%m%d}"


def test_diff_in_diff_matches_brute_force_with_varying_activity_gaps(spark):
    rng, period = Random(1), 3
    usage = {
        f"c{n}": {day: rng.randint(-1, 9) for day in rng.sample(range(25), 6)}
        for n in range(150)
    }
    first_use_days = {f"c{n}": n % 28 for n in range(100)}
    sessions = [
        session(
            client,
            _day_from_offset(day),
            [{"count": count}],
            normalized_channel="release",
        )
        for client, counts in usage.items()
        for day, count in counts.items()
    ]
    builders = (addon_ping, experiment_ping)
    pings = [
        build(client, day=_day_from_offset(day))
        for client, day in first_use_days.items()
        for build in builders
    ]

    def compute_deltas(first_use_day, day):
        pre = range(day - period, day)
        post = range(day, day + period)
        cohort = (
            counts
            for client, counts in usage.items()
            if first_use_days.get(client) == first_use_day
        )
        active = [counts for counts in cohort if counts.keys() & pre]
        return [
            sum(counts.get(d, 0) for d in post) - sum(counts.get(d, 0) for d in pre)
            for counts in active
        ]

    expected = [
        (
            _day_from_offset(day),
            "release",
            len(treated),
            len(control),
            fmean(treated),
            fmean(control),
            fmean(treated) - fmean(control),
        )
        for day in range(28)
        if (treated := compute_deltas(day, day))
        and (control := compute_deltas(None, day))
    ]
    events_df = extract_search_events(frame(spark, "pings", pings))
    assert len(expected) > 20
    assert_same_rows(
        estimate_diff_in_diff(
            frame(spark, "main_summary", sessions), events_df, period
        ),
        expected,
    )


def test_count_confirmations_matches_brute_force_at_microsecond_precision(either_path):
    rng = Random(2)

    def sample_timestamp():
        return (
            rng.randrange(5) * MATCH_WINDOW_MICROS
            + rng.randrange(3) * 1_000_000
            + rng.randint(-1, 1)
        )

    enable_events = [("a", sample_timestamp()) for _ in range(80)] + [("b", 0)]
    confirmations = [
        ("a", f"d{rng.randrange(60)}", sample_timestamp()) for _ in range(200)
    ]

    def build_expected_row(client, enabled_at):
        matches = [
            row
            for row in confirmations
            if row[0] == client and abs(row[2] - enabled_at) <= MATCH_WINDOW_MICROS
        ]
        return (
            client,
            enabled_at,
            len({row[1] for row in matches}),
            min((row[2] for row in matches), default=None),
        )

    result_df = count_confirmations(
        create_local_df(either_path, enable_events, "client_id string, at bigint"),
        create_local_df(
            either_path,
            confirmations,
            "client_id string, document_id string, at bigint",
        ),
    )
    micros_df = result_df.withColumns(
        {name: F.unix_micros(name) for name in ("enabled_at", "first_confirmed_at")}
    )
    assert_same_rows(
        micros_df, [build_expected_row(*event) for event in set(enable_events)]
    )
