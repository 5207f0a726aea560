"""Tests for the graph operators and shared-phone network reports, checked against a reference breadth-first search."""

from itertools import pairwise
from random import Random

import pytest

from ringbook.operators.graph import connected_components, find_nearest_source
from ringbook.reports import network
from tests.brute_force import shortest_distances, build_adjacency
from tests.support import make_call, make_df, collect_by_key, make_patient


@pytest.fixture
def many_tasks(spark):
    """Disable AQE partition coalescing so that no single task processes a whole component."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


@pytest.mark.usefixtures("many_tasks")
def test_connected_components_on_chain_star_and_random_edges(spark):
    rng = Random(0)
    edges = list(pairwise(rng.sample(range(400), 400)))
    edges += [(1500, leaf) for leaf in range(1000, 1400)]
    edges += [
        (rng.randrange(2000, 2300), rng.randrange(2000, 2300)) for _ in range(150)
    ] + [(5000, 5000)]
    graph = build_adjacency(edges)
    component_by_node = {node: min(shortest_distances(graph, node)) for node in graph}

    components_df = connected_components(
        spark.createDataFrame(edges + edges[::9], "a int, b int")
    )
    assert collect_by_key(components_df, "node", "component") == {
        node: component
        for node, component in component_by_node.items()
        if component != node
    }


@pytest.mark.usefixtures("no_broadcast")
def test_find_nearest_source(spark):
    rng = Random(1)
    edges = [(rng.randrange(120), rng.randrange(120)) for _ in range(80)]
    seeds = {node: rng.randrange(1000) for node in rng.sample(range(130), 30)}
    graph, expected = build_adjacency(edges), {}
    for seed, source in seeds.items():
        for node, distance in shortest_distances(graph, seed).items():
            expected[node] = min(
                expected.get(node, (distance, source)), (distance, source)
            )

    seeds_df = spark.createDataFrame(seeds.items(), "node int, source int")
    nearest_df = find_nearest_source(
        spark.createDataFrame(edges, "a int, b int"), seeds_df
    )
    assert collect_by_key(nearest_df, "node", "distance", "source") == expected


def test_bfs_on_long_chain_runs_about_three_jobs_per_level(spark, monkeypatch):
    monkeypatch.setattr("ringbook.operators.graph._LEVELS_PER_PLAN", 16)
    chain_df = spark.range(40, numPartitions=1).selectExpr("id AS a", "id + 1 AS b")
    spark.sparkContext.setJobGroup("chain", "")
    actual = collect_by_key(
        find_nearest_source(chain_df, spark.sql("SELECT 0L AS node, 7 AS source")),
        "node",
        "distance",
        "source",
    )
    spark.sparkContext.setJobGroup("others", "")
    assert actual == {node: (node, 7) for node in range(41)}
    assert len(spark.sparkContext.statusTracker().getJobIdsForGroup("chain")) < 130


@pytest.fixture(scope="module")
def village():
    """Generate patients, calls and their phone-sharing graph. Few patients are reached, so relay paths are long."""
    rng = Random(2)

    def random_digits():
        return rng.choice([str(rng.randrange(100, 560))] * 9 + [""])

    patients = [
        make_patient(
            f"P{i:03}",
            rng.choice([f"0{random_digits()}"] * 9 + [None]),
            status=rng.choice(["active"] * 3 + [None]),
        )
        for i in range(10, 300)
    ]
    statuses = ["Completed"] + ["Busy", None] * 8
    calls = [
        make_call(
            str(i),
            f"+234{random_digits()}",
            pid=f"P{rng.randrange(300):03}",
            afternoon_endstatus=rng.choice(statuses),
        )
        for i in range(330)
    ]
    patient_phones = {(call["pid"], call["phone"]) for call in calls}
    patient_phones |= {
        (patient["pid"], "+234" + (patient["phone"] or "").lstrip("0"))
        for patient in patients
    }
    return (
        patients,
        calls,
        build_adjacency(
            (pid_a, pid_b)
            for pid_a, phone_a in patient_phones
            for pid_b, phone_b in patient_phones
            if pid_a == pid_b or phone_a == phone_b != "+234"
        ),
    )


def test_find_phone_sharing_groups(spark, village):
    patients, calls, graph = village
    arms = {pid: i % 3 == 0 for i, pid in enumerate(sorted(graph)) if i % 4}
    assignments_df = make_df(
        spark,
        "assignments",
        ({"pid": pid, "receivecalls": arm} for pid, arm in arms.items()),
    )
    groups = {pid: shortest_distances(graph, pid).keys() for pid in graph}

    groups_df = network.find_phone_sharing_groups(
        make_df(spark, "patients", patients),
        make_df(spark, "calls", calls),
        assignments_df,
    )
    assert collect_by_key(groups_df, "pid", "group_id", "n_members", "mixed_arms") == {
        pid: (min(group), len(group), {True, False} <= set(map(arms.get, group)))
        for pid, group in groups.items()
    }


def test_compute_relay_hops(spark, village):
    patients, calls, graph = village
    reached_pids = {
        call["pid"] for call in calls if call["afternoon_endstatus"] == "Completed"
    }
    active_pids = {
        patient["pid"] for patient in patients if patient["status"] == "active"
    }
    expected = {
        pid: min(
            (
                (hops, relay_pid)
                for relay_pid, hops in shortest_distances(graph, pid).items()
                if relay_pid in reached_pids
            ),
            default=(None, None),
        )
        for pid in active_pids & {call["pid"] for call in calls} - reached_pids
    }
    assert {None, 1, 2, 3, 4} <= {hops for hops, _ in expected.values()}

    hops_df = network.compute_relay_hops(
        make_df(spark, "patients", patients), make_df(spark, "calls", calls)
    )
    assert collect_by_key(hops_df, "pid", "hops", "relay_pid") == expected
