"""Estimates, samples and models have no single correct output; these tests check their invariants and error bounds."""

import math
from collections import Counter
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest

from beaconframe.plans.experiment.effects import effect_bootstrap_interval
from beaconframe.plans.models.lookalikes import CALIPER, propensity_matched_effect
from beaconframe.plans.models.predictions import (
    enrollment_propensity_model,
    search_fallback_model,
    uninstall_risk_model,
)
from beaconframe.plans.models.segments import usage_segments
from beaconframe.plans.profile.sessions import summary_preview
from beaconframe.plans.quality.senders import approx_heavy_senders, client_sample
from beaconframe.plans.usage.audience import approx_active_clients
from beaconframe.plans.usage.totals import approx_session_quantiles
from beaconframe.streaming.pings import stream_unique_pings
from tests.support.compare import assert_same_rows
from tests.support.plain import group_rows, parse_valid_day


def parametrize_job_datasets(job, sample="sample"):
    return pytest.mark.parametrize(
        ("job", "data"), [(job, data) for data in (sample, "awkward", "empty")]
    )


def area_under_curve(labels: pd.Series, scores: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    return (
        (scores.rank()[labels].sum() - positives * (positives + 1) / 2)
        / positives
        / negatives
    )


@parametrize_job_datasets(summary_preview)
def test_preview_returns_up_to_ten_recent_rows_unchanged(job, data, result, plain):
    recent = [row for row in plain.sessions if row.submission_date_s3 > "20170101"]
    source_counts = Counter(
        repr({name: getattr(row, name) for name in result.column_names})
        for row in recent
    )
    assert result.num_rows == min(10, len(recent))
    assert Counter(map(repr, result.to_pylist())) <= source_counts


@parametrize_job_datasets(stream_unique_pings)
def test_stream_deduplication_keeps_one_source_row_per_document(
    job, data, result, plain
):
    source_rows = {
        tuple(getattr(ping, name) for name in result.column_names)
        for ping in plain.pings
    }
    deduplicated_rows = [tuple(row.values()) for row in result.to_pylist()]
    assert set(deduplicated_rows) <= source_rows
    assert sorted(row[:3] for row in deduplicated_rows) == sorted(
        {row[:3] for row in source_rows}
    )


@parametrize_job_datasets(approx_active_clients, "big sample")
def test_approx_client_counts_are_within_tolerance(job, data, result, plain):
    rows = (row for rows in plain.dated_sessions.values() for row in rows)
    groups = group_rows(rows, lambda row: (row.day, row.country))
    clients = {key: {row.client_id for row in group} for key, group in groups.items()}
    assert result.num_rows == len(clients)
    for row in result.to_pylist():
        for column, days in {"daily_clients": 1, "monthly_clients": 28}.items():
            window = (
                parse_valid_day(row["date"]) - timedelta(days=offset)
                for offset in range(days)
            )
            exact = len(
                set().union(*(clients.get((day, row["country"]), ()) for day in window))
            )
            assert abs(row[column] - exact) <= max(2, 0.05 * exact)


@parametrize_job_datasets(approx_session_quantiles, "big sample")
def test_session_length_quantiles_are_within_rank_error(job, data, result, plain):
    valid_rows = (
        row
        for row in plain.sessions
        if row.subsession_length is not None and row.subsession_length >= 0
    )
    groups = group_rows(
        valid_rows, lambda row: (row.submission_date_s3, row.normalized_channel)
    )
    assert result.num_rows == len(groups)
    for row in result.to_pylist():
        values = np.array(
            [
                session.seconds
                for session in groups[row["submission_date_s3"], row["channel"]]
            ]
        )
        assert row["value_count"] == len(values)
        for percentile in (25, 50, 75, 99):
            estimate = row[f"p{percentile}"]
            assert estimate in values
            assert (
                (values < estimate).mean() - 0.005
                <= percentile / 100
                <= (values <= estimate).mean() + 0.005
            )


@parametrize_job_datasets(approx_heavy_senders)
def test_heavy_senders_include_frequent_ids_and_exclude_rare_ids(
    job, data, result, plain
):
    inputs = {
        "main_summary": [row.client_id for row in plain.sessions],
        "pings": [ping.client for ping in plain.pings],
        "search_export": [search.partner_id for search in plain.box_uses],
    }
    for name, ids in inputs.items():
        exact_counts = Counter(filter(None, ids))
        total_rows = exact_counts.total()
        reported = {
            row["sender_id"]: row
            for row in result.to_pylist()
            if row["input_name"] == name
        }
        assert {
            sender
            for sender, count in exact_counts.items()
            if count > 0.002 * total_rows
        } <= reported.keys()
        for sender, row in reported.items():
            assert row["total_rows"] == total_rows
            assert (
                abs(row["estimated_rows"] - exact_counts[sender])
                <= 0.001 * total_rows
                <= exact_counts[sender]
            )


@parametrize_job_datasets(client_sample)
def test_sample_keeps_all_rows_for_about_ten_percent_of_clients(
    job, data, result, plain
):
    summary_counts = Counter(row.client_id for row in plain.sessions)
    ping_counts = Counter(ping.client for ping in plain.pings)
    clients = (summary_counts.keys() | ping_counts.keys()) - {None}
    assert (
        abs(result.num_rows - 0.1 * len(clients)) <= 1.5 * math.sqrt(len(clients)) + 1
    )
    sampled = clients & set(result["client_id"].to_pylist())
    assert_same_rows(
        result.to_pylist(),
        [(client, summary_counts[client], ping_counts[client]) for client in sampled],
    )


@parametrize_job_datasets(effect_bootstrap_interval)
def test_bootstrap_interval_matches_normal_approximation(job, data, result, plain):
    def log_searches(client, first, last):
        return math.log1p(
            max(
                0,
                plain.total_between(
                    client, "searches", plain.first_uses[client], first, last
                ),
            )
        )

    changes = np.array(
        [
            log_searches(client, 0, 13) - log_searches(client, -14, -1)
            for client in plain.first_uses
        ]
    )
    (row,) = result.to_pylist()
    if not len(changes):
        assert list(row.values()) == [0, None, None, None]
        return
    mean = changes.mean()
    sem = changes.std() / math.sqrt(len(changes))
    assert (row["participants"], row["mean_change"]) == (
        len(changes),
        pytest.approx(mean),
    )
    assert (row["ci_low"], row["ci_high"]) == pytest.approx(
        (mean - 1.96 * sem, mean + 1.96 * sem), abs=0.5 * sem
    )


@parametrize_job_datasets(uninstall_risk_model, "big sample")
def test_uninstall_risk_meets_auc_threshold_on_held_out_cohorts(
    job, data, result, plain
):
    last_day = max(
        filter(None, (parse_valid_day(ping.submission_date) for ping in plain.pings)),
        default=None,
    )
    pings = plain.by_client("experiment")
    expected = []
    for client, first_use in plain.first_uses.items():
        days = (
            parse_valid_day(ping.submission_date)
            for ping in pings[client]
            if ping.event == "partnerUninstalled"
        )
        uninstalled = any(0 <= (day - first_use).days <= 13 for day in days if day)
        if (last_day - first_use).days >= 13:
            expected.append((client, first_use >= date(2017, 2, 11), uninstalled))
    assert_same_rows(result.drop_columns("risk").to_pylist(), expected)
    pdf = result.to_pandas()
    assert pdf["risk"].between(0, 1).all()
    if data == "big sample":
        held_out = pdf[pdf["held_out"]]
        assert area_under_curve(held_out["uninstalled"], held_out["risk"]) >= 0.68


@parametrize_job_datasets(enrollment_propensity_model, "big sample")
def test_propensity_meets_auc_threshold_and_is_calibrated_on_held_out_clients(
    job, data, result, plain
):
    early = [
        client
        for client, rows in plain.dated_sessions.items()
        if min(row.day for row in rows) < date(2017, 1, 9)
    ]
    expected = [
        (client, client.endswith(tuple("0123")), client in plain.enrolled)
        for client in early
    ]
    assert_same_rows(result.drop_columns("propensity").to_pylist(), expected)
    pdf = result.to_pandas()
    assert pdf["propensity"].between(0, 1).all()
    if data == "big sample":
        held_out = pdf[pdf["held_out"]]
        assert area_under_curve(held_out["enrolled"], held_out["propensity"]) >= 0.68
        assert held_out["propensity"].mean() == pytest.approx(
            held_out["enrolled"].mean(), abs=0.05
        )


@parametrize_job_datasets(search_fallback_model)
def test_fallback_model_beats_base_rate_log_loss_on_held_out_days(
    job, data, result, plain
):
    splits = group_rows(
        (row for row in plain.box_uses if row.day), lambda row: row.day >= "20170220"
    )
    training, held_out = (
        [row.selection_type == "query" for row in splits.get(split, [])]
        for split in (False, True)
    )
    pdf = result.to_pandas()
    assert (pdf["box_uses"].sum(), pdf["fallbacks"].sum()) == (
        len(held_out),
        sum(held_out),
    )
    assert not pdf.duplicated(result.column_names[:4]).any()
    assert pdf["probability"].between(0, 1, inclusive="neither").all()

    def log_loss(prob):
        return -(
            pdf["fallbacks"] * np.log(prob)
            + (pdf["box_uses"] - pdf["fallbacks"]) * np.log(1 - prob)
        ).sum()

    if data == "sample":
        assert log_loss(pdf["probability"]) <= 0.9 * log_loss(np.mean(training))


@parametrize_job_datasets(usage_segments)
def test_segments_are_compact_and_assign_clients_to_nearest_centroid(
    job, data, result, plain
):
    expected = []
    for client, rows in plain.dated_sessions.items():
        days = len({row.day for row in rows})
        seconds = sum(row.seconds for row in rows)
        searches = sum(row.searches for row in rows)
        expected.append(
            (client, days, max(seconds, 0) / 3600 / days, max(searches, 0) / days)
        )
    assert_same_rows(result.drop_columns("segment").to_pylist(), expected)
    if data == "sample":
        points = np.log1p(result.to_pandas().iloc[:, 1:4].to_numpy())
        segments = result["segment"].to_numpy()
        assert set(segments) == {0, 1, 2, 3}
        centroids = np.array(
            [points[segments == segment].mean(axis=0) for segment in range(4)]
        )
        distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
        assert (distances.argmin(axis=1) == segments).mean() >= 0.95
        assert ((points - centroids[segments]) ** 2).sum() <= 0.5 * (
            (points - points.mean(axis=0)) ** 2
        ).sum()


@parametrize_job_datasets(propensity_matched_effect, "big sample")
def test_propensity_matching_assigns_unique_controls_and_improves_balance(
    job, data, result, plain
):
    senders = plain.by_client("addon").keys() | plain.by_client("experiment").keys()
    non_users = {row.client_id for row in plain.sessions} - {None} - senders
    pdf = result.to_pandas()
    matched = pdf.dropna(subset="control_id")
    assert sorted(pdf["client_id"]) == sorted(plain.first_uses)
    assert matched["control_id"].is_unique and set(matched["control_id"]) <= non_users
    assert len(matched) == min(len(pdf), len(non_users))
    assert (pdf["close"] == (pdf["distance"] <= CALIPER)).all()
    treated, control = (
        np.log(matched[name] / (1 - matched[name]))
        for name in ("propensity", "control_propensity")
    )
    logit_distances = (treated - control).abs()
    assert np.allclose(
        logit_distances * matched["distance"].max(),
        matched["distance"] * logit_distances.max(),
    )

    def compute_search_change(client, start):
        before, after = (
            plain.total_between(client, "searches", start, offset, offset + 13)
            for offset in (-14, 0)
        )
        return after - before

    for pair in matched.itertuples():
        start = plain.first_uses[pair.client_id]
        assert pair.searches_difference == compute_search_change(
            pair.client_id, start
        ) - compute_search_change(pair.control_id, start)
    if data == "big sample":
        study_metrics = pdf.iloc[0]
        assert pdf["close"].mean() > 0.6
        assert (
            study_metrics["imbalance_after"] < 0.1 < study_metrics["imbalance_before"]
        )
        assert study_metrics["searches_effect"] == pytest.approx(
            pdf["searches_difference"][pdf["close"]].mean()
        )
