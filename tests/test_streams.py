"""Tests for streaming jobs across restarts, with late and duplicate input."""

from itertools import count

import pyarrow.parquet as pq
import pytest
from ringbook.plans.days import live_day_stream
from ringbook.streaming import monitors
from ringbook.streaming.ingest import RequestIngest
from tests.support import (
    make_arrow_table,
    at,
    make_call,
    make_change,
    make_connect_event,
    days,
    end,
    make_df,
    collect_by_key,
    make_response,
)

PHONE = "+234990001"


@pytest.fixture
def deliver(tmp_path):
    """Provide a helper that writes rows as one input file, runs a job to completion and returns its result."""
    input_dir = tmp_path / "inbox"
    file_counter = count()
    input_dir.mkdir()

    def write_and_run(job, table, rows):
        pq.write_table(
            make_arrow_table(table, rows), input_dir / f"{next(file_counter)}.parquet"
        )
        return job.watch(str(input_dir)).result()

    return write_and_run


def _make_messages(table, ids):
    """Build one message per ID, spread over at most 1,000 calls (ID modulo 1,000)."""
    factories = {
        "callbacks": lambda n: end(n, at("09:00"), "Busy", str(n % 1000)),
        "responses": lambda n: make_response(
            n, [str(n % 1000)], client_error="timeout"
        ),
        "ledger_changes": lambda n: make_change(
            n, "update", str(n % 1000), note=str(n)
        ),
    }
    return map(factories[table], ids)


def test_stream_with_trigger_interval_keeps_processing_new_files(
    spark, store, tmp_path
):
    input_dir = tmp_path / "live"
    input_dir.mkdir()
    job = monitors.TrafficCountMonitor(store)
    query = job.start(
        spark.readStream.schema(job.schema).parquet(str(input_dir)),
        interval="100 milliseconds",
    )
    try:
        for n_events in (1, 2):
            make_df(
                spark, "callbacks", [make_connect_event(n_events, at("09:00"))]
            ).write.parquet(str(input_dir), mode="append")
            query.processAllAvailable()
            assert collect_by_key(job.result(), "window_start", "n_unknown") == {
                at("09:00"): n_events
            }
    finally:
        query.stop()


def test_late_inbound_event_merges_two_bursts_across_midnight(store, deliver):
    def make_inbound_events(*times):
        return [
            make_connect_event(
                int(time_str.replace(":", "")), at(time_str), direction="inbound"
            )
            for time_str in times
        ]

    job = monitors.CallerBurstMonitor(store)
    bursts_df = deliver(
        job,
        "callbacks",
        make_inbound_events("22:30", "22:40", "22:50", "23:10", "23:11", "23:12"),
    )
    assert collect_by_key(bursts_df, "first_ts", "n_rings") == {
        at("22:30"): 3,
        at("23:10"): 3,
    }
    assert collect_by_key(
        deliver(job, "callbacks", make_inbound_events("23:00")), "first_ts", "n_rings"
    ) == {at("22:30"): 7}


def test_late_end_event_on_next_day_retracts_unfinished_call(store, deliver):
    job = monitors.UnfinishedCallMonitor(store)
    assert (
        deliver(
            job,
            "callbacks",
            [make_connect_event(1, at("22:50")), end(2, at("23:05:01"), "Busy")],
        ).count()
        == 1
    )
    assert deliver(job, "callbacks", [end(3, at("23:05"), "Busy")]).isEmpty()


def test_late_completed_calls_retract_unanswered_rate_alert(spark, store, deliver):
    job = monitors.UnansweredRateMonitor(
        store, make_df(spark, "calls", [make_call("a")])
    )
    assert (
        deliver(
            job, "callbacks", [end(n, at("09:00"), "NotAnswered") for n in range(5)]
        ).count()
        == 4
    )
    assert deliver(
        job, "callbacks", [end(n, at("09:00"), "Completed") for n in range(5, 10)]
    ).isEmpty()


def test_late_completed_call_updates_phone_state_in_event_time_order(store, deliver):
    job = monitors.PhoneStateMonitor(store)
    failures = [end(n, at("09:00", days(-n)), "Busy") for n in range(4)]
    deliver(job, "callbacks", [*failures, end(9, at("09:00"), "Busy", "other")])
    states_df = deliver(job, "callbacks", [end(8, at("10:00", days(-2)), "Completed")])
    assert collect_by_key(
        states_df,
        "phone",
        "n_ends",
        "last_state",
        "last_completed_ts",
        "n_failed_since",
    ) == {
        PHONE: (5, "Busy", at("10:00", days(-2)), 2),
        "other": (1, "Busy", None, 1),
    }
