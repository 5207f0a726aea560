"""Tests for the sketch-based estimates, checked against exact results."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from decimal import Decimal
from random import Random

import pytest

from ringbook.reports import sketches
from tests.support import (
    at,
    make_call,
    make_connect_event,
    days,
    make_df,
    collect_by_key,
)


def test_rolling_reach_uses_trailing_four_week_window(spark):
    rng = Random(0)
    calls = [
        make_call(
            str(i),
            f"+234{rng.randrange(3000)}",
            pid=f"P{rng.randrange(20_000)}",
            date=days(-rng.randrange(40)),
        )
        for i in range(30_000)
    ]
    calls += [
        make_call(f"rare {offset}", "", site="", date=days(offset))
        for offset in (-28, -27, 0)
    ]

    estimates = sketches.estimate_rolling_reach(
        make_df(spark, "calls", calls)
    ).collect()
    assert sorted((row.site, row.date) for row in estimates) == sorted(
        {(call["site"], call["date"]) for call in calls}
    )
    for site, window_end, n_rows, approx_patients, approx_phones in estimates:
        window_calls = [
            call
            for call in calls
            if call["site"] == site and 0 <= (window_end - call["date"]).days < 28
        ]
        assert n_rows == len(window_calls)
        assert approx_patients == pytest.approx(
            len({call["pid"] for call in window_calls}), rel=0.03
        )
        assert approx_phones == pytest.approx(
            len({call["phone"] for call in window_calls}), rel=0.03
        )


def test_duration_quantiles_are_observed_values_within_rank_error(spark):
    rng = Random(0)
    calls = []
    durations_by_file = defaultdict(list)
    for i in range(20_000):
        calls.append(make_call(str(i), actual_call=i % 10 > 0))
        for slot in ("morning", "afternoon"):
            file_name = "rare" if i == 1 else rng.choice(["a", "b", None])
            seconds = Decimal(int(rng.expovariate(1 / 4000)) - 100) / 100
            calls[-1] |= {
                f"{slot}_audio_file_name": file_name,
                f"{slot}_duration": seconds,
            }
            if file_name and seconds > 0 and i % 10:
                durations_by_file[file_name].append(seconds)

    estimates = sketches.estimate_duration_quantiles(
        make_df(spark, "calls", calls).repartition(5)
    ).collect()
    assert sorted(row[:2] for row in estimates) == [
        (file_name, p) for file_name in ("a", "b", "rare") for p in (10, 50, 90, 99)
    ]
    for file_name, percentile, n_values, seconds in estimates:
        sorted_durations = sorted(durations_by_file[file_name])
        assert n_values == len(sorted_durations) and seconds in sorted_durations
        assert (
            bisect_left(sorted_durations, seconds)
            <= (percentile + 0.2) / 100 * n_values
        )
        assert (
            bisect_right(sorted_durations, seconds)
            >= (percentile - 0.2) / 100 * n_values
        )


def test_frequent_callers_finds_heavy_hitters_in_long_tail(spark):
    phones = ["desk"] * 10_000 + [""] * 70 + ["just enough"] * 61 + ["just short"] * 60
    phones += [str(i) for i in range(30_000 - len(phones))]
    event_phones = Random(0).sample(phones, len(phones)) + [None] * 500
    events_df = make_df(
        spark,
        "callbacks",
        (make_connect_event(0, at("09:00"), phone) for phone in event_phones),
    ).repartition(5)
    expected = {
        phone: (count, 30_000) for phone, count in Counter(phones).items() if count > 60
    }
    assert (
        collect_by_key(
            sketches.find_frequent_callers(events_df),
            "phone",
            "approx_events",
            "n_total",
        )
        == expected
    )
