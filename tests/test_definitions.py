"""Parity tests comparing the named queries with their reference SQL definitions."""

import pytest

from ringbook.errors import SchemaError
from ringbook.plans.catalog import has_sql_definition, get_named_queries
from tests.support import (
    assert_same_rows,
    at,
    make_call,
    run_sql_definition,
    end,
    collect_records,
    make_row,
    write_tables,
)

QUERIES = get_named_queries()
SQL_DEFINED_QUERIES = [name for name in QUERIES if has_sql_definition(name)]

# Queries that build the ledger, and queries whose execution plan changes when a table is large.
CORE_QUERIES = [
    "morning_plan",
    "reconcile_acks",
    "parse_callbacks",
    "route_callbacks",
    "day_replay",
    "ledger_catch_up",
]
SIZE_DEPENDENT_QUERIES = [
    "ledger_catch_up",
    "ledger_merge",
    "update_by_key",
    "record_outcomes",
    "table_from_dictionary",
]

# Queries that take the call details or slot from the first match when several calls share a phone number.
FIRST_MATCH_QUERIES = [
    *("caller_validity", "callback_lookup", "record_outcome", "record_outcomes"),
]


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.mark.usefixtures("no_broadcast")
@pytest.mark.parametrize("name", SIZE_DEPENDENT_QUERIES)
def test_matches_sql_definition_without_broadcast_joins(spark, odd_dir, name):
    assert_same_rows(QUERIES[name](spark, odd_dir), run_sql_definition(name, odd_dir))


def test_form_table_upkeep_requires_declared_columns_but_allows_empty_input(
    spark, odd, empty_dir, tmp_path
):
    dictionary_only_dir = write_tables(
        tmp_path, {"data_dictionary": odd["data_dictionary"]}
    )
    assert QUERIES["form_table_upkeep"](spark, dictionary_only_dir).isEmpty()
    with pytest.raises(SchemaError, match="enr_date as date"):
        QUERIES["form_table_upkeep"](spark, empty_dir)


@pytest.fixture(scope="module")
def replanned_dir(spark, odd, odd_dir, tmp_path_factory):
    """Write inputs whose ledger has the ``morning_plan`` calls plus, per phone, an older call whose uuid sorts last."""
    planned_calls = [
        make_row("calls", **row)
        for row in collect_records(QUERIES["morning_plan"](spark, odd_dir).dropna())
    ]
    phones = sorted({call["phone"] for call in planned_calls if call["actual_call"]})
    older_calls = [
        make_call(f"ffffffff-{n}", phone, curr_call="afternoon", site="older")
        for n, phone in enumerate(phones)
    ]
    end_events = [
        end(n, at("15:00"), "NotAnswered", phone) for n, phone in enumerate(phones * 5)
    ]
    end_events += [
        end(1000 + n, at("09:00"), "Completed", phone) for n, phone in enumerate(phones)
    ]
    return write_tables(
        tmp_path_factory.mktemp("replanned"),
        odd | {"calls": planned_calls + older_calls, "callbacks": end_events},
    )


@pytest.mark.parametrize("name", FIRST_MATCH_QUERIES)
def test_first_match_uses_lowest_uuid_regardless_of_call_source(
    spark, replanned_dir, name
):
    expected = run_sql_definition(name, replanned_dir)
    assert expected
    assert_same_rows(QUERIES[name](spark, replanned_dir), expected)
