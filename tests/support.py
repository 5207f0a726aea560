"""Test helpers for building small tables and comparing results."""

import io
import json
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from contextlib import contextmanager, redirect_stdout
from datetime import date, datetime, time, timedelta
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from ringbook.plans.catalog import load_sql_definition
from ringbook.plans.common import RUN_DATE
from ringbook.sources.inputs import INPUT_SCHEMAS
from ringbook.sources.table import Table

type Tables = dict[str, list[dict]]

DAY = RUN_DATE


def days(offset: int) -> date:
    """Return the date ``offset`` days after the run date."""
    return DAY + timedelta(days=offset)


def at(time_of_day: str, day: date = DAY) -> datetime:
    """Return the naive UTC timestamp for a time of day on ``day``."""
    return datetime.combine(day, time.fromisoformat(time_of_day))


def make_row(table_name: str, **values: object) -> dict:
    """Build an input table row, with unspecified columns set to null."""
    return dict.fromkeys(INPUT_SCHEMAS[table_name].names) | values


def make_patient(
    pid: str, phone: str | None = "0990001", gap: int = 1, **values: object
) -> dict:
    """Build an eligible patient whose visit is ``gap`` days after the run date."""
    defaults = {
        "langpref": "hausa",
        "site": "kuri",
        "phoneowner": "own",
        "status": "active",
        "status_detail": "otp",
    }
    return (
        make_row(
            "patients",
            pid=pid,
            phone=phone,
            nvdate=days(gap),
            b_phoneconsent=True,
            **defaults,
        )
        | values
    )


def make_call(uuid: str, phone: str = "+234990001", **values: object) -> dict:
    """Build a newly logged call on the run date, with ``actual_call`` set."""
    defaults = {
        "call_type": "wk1",
        "site": "kuri",
        "language": "hausa",
        "phone_type": "own",
        "curr_call": "morning",
    }
    flags = {"actual_call": True, "morning_answer": False}
    return (
        make_row(
            "calls",
            uuid=uuid,
            pid=f"P{uuid}",
            date=DAY,
            phone=phone,
            **defaults,
            **flags,
        )
        | values
    )


def make_connect_event(
    event_id: int,
    ts: datetime,
    phone: str | None = "+234990001",
    direction: str = "outbound",
) -> dict:
    """Build a call-connected callback event."""
    return make_row(
        "callbacks",
        event_id=event_id,
        event_ts=ts,
        isActive="1",
        direction=direction,
        callerNumber=phone,
    )


def end(
    event_id: int,
    ts: datetime,
    state: str | None,
    phone: str | None = "+234990001",
    **values: object,
) -> dict:
    """Build a call-ended callback event."""
    end_fields = {"isActive": "0", "callSessionState": state, "durationInSeconds": "0"}
    return make_connect_event(event_id, ts, phone) | end_fields | values


def make_response_body(*entries: tuple[str | None, str | None]) -> str:
    """Build a valid JSON response body from (phone number, status) pairs."""
    return json.dumps(
        {
            "errorMessage": "None",
            "entries": [{"phoneNumber": p, "status": s} for p, s in entries],
        }
    )


def make_response(
    batch_id: int, numbers: list[str], body: str | None = None, **values: object
) -> dict:
    """Build a ``responses`` row for a request sent in the run date's morning slot."""
    defaults = {"date": DAY, "slot": "morning", "sent_ts": at("07:00")}
    return (
        make_row("responses", batch_id=batch_id, numbers=numbers, body=body, **defaults)
        | values
    )


def make_change(change_id: int, op: str, uuid: str | None, **values: object) -> dict:
    """Build a change feed record. Inserts have all required columns set unless overridden by ``values``."""
    base_row = make_row(
        "ledger_changes", change_id=change_id, batch_id=0, op=op, uuid=uuid
    )
    insert_values = {
        name: value
        for name, value in make_call(uuid).items()
        if op == "insert" and name in base_row
    }
    return base_row | insert_values | values


def make_arrow_table(table_name: str, rows: Iterable[dict]) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(INPUT_SCHEMAS[table_name]))


def make_df(
    spark: SparkSession, table_name: str, rows: Iterable[dict] = ()
) -> DataFrame:
    """Create a DataFrame with the schema of the given input table."""
    return spark.createDataFrame(
        make_arrow_table(table_name, rows), INPUT_SCHEMAS[table_name]
    )


def write_tables(folder: Path, tables: Tables) -> str:
    """Write every input table to ``folder`` as Parquet. Tables missing from ``tables`` are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in INPUT_SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, ())), folder / f"{name}.parquet"
        )
    return str(folder)


def collect_records(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def collect_by_key(df: DataFrame, key: str, *columns: str) -> dict:
    """Map each key to its column value, or to a tuple for multiple columns. Assert that keys are unique."""
    rows = df.select(key, *columns).collect()
    assert len({row[0] for row in rows}) == len(rows)
    return {row[0]: row[1] if len(columns) == 1 else row[1:] for row in rows}


def run_sql_definition(query_name: str, folder: str) -> list[dict]:
    """Run a named query's SQL definition in DuckDB against the input tables in ``folder``."""
    with duckdb.connect() as conn:
        for table_name in INPUT_SCHEMAS:
            conn.read_parquet(f"{folder}/{table_name}.parquet").create_view(table_name)
        return conn.sql(load_sql_definition(query_name)).to_arrow_table().to_pylist()


def assert_same_rows(
    actual: DataFrame | Iterable[dict], expected: DataFrame | Iterable[dict]
) -> None:
    """Assert row equality, counting duplicates and ignoring order. Floats are compared to nine significant digits."""

    def to_multiset(rows: DataFrame | Iterable[dict]) -> Counter:
        return Counter(
            tuple(
                (name, float(f"{x:.9g}") if isinstance(x, float) else x)
                for name, x in sorted(row.items())
            )
            for row in (collect_records(rows) if isinstance(rows, DataFrame) else rows)
        )

    actual_rows = to_multiset(actual)
    expected_rows = to_multiset(expected)
    assert (
        actual_rows == expected_rows
    ), f"unexpected: {list(actual_rows - expected_rows)[:3]}\nmissing: {list(expected_rows - actual_rows)[:3]}"


def list_parquet_files(folder: str) -> set[Path]:
    """List the Parquet part files under ``folder`` recursively. Every write produces new file names."""
    return set(Path(folder).rglob("part-*.parquet"))


@contextmanager
def rows_written(folder: str) -> Iterator[list[int]]:
    """Yield a list that is populated on exit with the row count of each new Parquet file under ``folder``."""
    existing_files = list_parquet_files(folder)
    row_counts = []
    yield row_counts
    row_counts += (
        pq.read_metadata(file).num_rows
        for file in list_parquet_files(folder) - existing_files
    )


def measure_shuffle_rows(df: DataFrame) -> list[int]:
    """Execute ``df`` and return the row count of each shuffle stage."""
    df.collect()
    with redirect_stdout(io.StringIO()) as plan:
        df.explain("formatted")
    return [
        int(float(n))
        for n in re.findall(r"ShuffleQueryStage.*rowCount=([\d.E+]+)", plan.getvalue())
    ]


@contextmanager
def rows_shuffled(spark: SparkSession) -> Iterator[list[int]]:
    """Yield a list that collects ``measure_shuffle_rows`` results for every table write and checkpoint in the block."""
    df_class, row_counts = type(spark.range(0)), []
    original_write = Table._write
    original_checkpoint = df_class.checkpoint

    def write_spy(table: Table, df: DataFrame, *args: str, **options: str) -> None:
        original_write(table, df, *args, **options)
        row_counts.extend(measure_shuffle_rows(df))

    def checkpoint_spy(df: DataFrame) -> DataFrame:
        checkpointed_df = original_checkpoint(df)
        row_counts.extend(measure_shuffle_rows(df))
        return checkpointed_df

    with (
        mock.patch.object(Table, "_write", write_spy),
        mock.patch.object(df_class, "checkpoint", checkpoint_spy),
    ):
        yield row_counts


class SimulatedCrash(Exception):
    """Raised to simulate a process crash."""


@contextmanager
def stop_before_write(number: int) -> Iterator[None]:
    """Allow ``number`` table writes, then raise ``SimulatedCrash`` instead of writing."""
    original_write = Table._write
    allowed_writes = iter(range(number))

    def write_or_crash(*args: object, **options: str) -> None:
        if next(allowed_writes, None) is None:
            raise SimulatedCrash
        original_write(*args, **options)

    with mock.patch.object(Table, "_write", write_or_crash):
        yield
