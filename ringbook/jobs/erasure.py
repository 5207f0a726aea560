"""Erase the phone numbers of non-consenting carers from the case table, the ledger and the three log tables.

A withdrawn patient's own phone numbers are always erased. The logs identify people only by phone number, so a number
is erased there only if it is *private*, meaning that it belongs exclusively to withdrawn patients.
"""

import json
import re
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_union,
    bool_and,
    coalesce,
    col,
    collect_set,
    explode,
    isnotnull,
    isnull,
    lit,
    size,
    transform,
    udf,
    when,
)

from ringbook.errors import RingbookError
from ringbook.functions.cases import normalize_phone
from ringbook.functions.logic import with_pushdown_barrier, holds
from ringbook.functions.text import extract_form_field
from ringbook.operators.acks import parse_response_body
from ringbook.operators.joins import lookup_join
from ringbook.sources.inputs import INPUT_SCHEMAS, InputTables
from ringbook.sources.store import Store
from ringbook.sources.table import Table
from ringbook.staging import stage

ERASED = "erased"
TABLES = ("requests", "responses", "callbacks", "calls", "patients")


def get_erased_tables(store: Store) -> InputTables:
    """Return the erased copies of the input tables, which can themselves be used as job input."""
    return InputTables(store.spark, store.path("erased"))


def erase_withdrawn_patients(store: Store, inputs: InputTables) -> DataFrame:
    """Write erased copies of the five tables to ``get_erased_tables``, verify them, and return an audit log.

    The audit log, also saved as ``erasures``, identifies each changed row by its table and first column and contains
    no phone numbers. The inputs may be the erased tables themselves: the tables that map numbers to patients are
    written last, so an interrupted run can be retried.
    """
    eraser = _Eraser(inputs["patients"], inputs["calls"])
    erased_tables = get_erased_tables(store)
    audit_df = store.save("erasures", eraser.changed_rows(inputs))
    for name in TABLES:
        Table(store.spark, erased_tables.path(name), INPUT_SCHEMAS[name]).overwrite(
            eraser.erase(name, inputs[name])
        )
    if missed := eraser.changed_rows(erased_tables).first():
        raise RingbookError(
            f"row {missed.row_id} of {missed.table_name} still holds a number that was to be erased"
        )
    return audit_df


class _Eraser:
    """Masks phone numbers using lookup tables of withdrawn patients and their private numbers."""

    def __init__(self, patients: DataFrame, calls: DataFrame) -> None:
        hit_flag = lit(True).alias("hit")
        self._withdrawn = stage(
            patients.filter(~col("b_phoneconsent")).select("pid", hit_flag)
        ).join_side
        has_phone = col("phone") != ERASED
        phones_df = patients.filter(has_phone).select(
            "pid", normalize_phone(col("phone")).alias("number")
        )
        owners_df = lookup_join(
            phones_df.union(calls.filter(has_phone).select("pid", "phone")),
            self._withdrawn,
            ["pid"],
        )
        numbers_df = owners_df.groupBy("number").agg(
            bool_and(holds(col("hit"))).alias("hit")
        )
        self._private = stage(numbers_df.filter("hit")).join_side

    def changed_rows(self, tables: InputTables) -> DataFrame:
        """Return a deduplicated list of the rows that contain values to erase."""

        def get_table_changes(name: str) -> DataFrame:
            changed_df = self.erase(name, tables[name]).filter(col("n_erased") > 0)
            row_id = col(INPUT_SCHEMAS[name].names[0]).cast("string")
            return changed_df.select(
                lit(name).alias("table_name"), row_id.alias("row_id"), "n_erased"
            )

        return reduce(DataFrame.union, map(get_table_changes, TABLES)).distinct()

    def erase(self, name: str, df: DataFrame) -> DataFrame:
        """Mask the phone numbers in a table and add ``n_erased``, the count of values erased from each row."""
        match name:
            case "patients" | "calls":
                return _mask_column(
                    lookup_join(df, self._withdrawn, ["pid"]), "phone", ERASED
                )
            case "callbacks":
                return _mask_column(
                    self._flag(df, col("callerNumber")), "callerNumber", ERASED
                )
            case "requests":
                return _mask_column(
                    self._flag(df, extract_form_field(col("body"), "callerNumber")),
                    "body",
                    None,
                )
        return self._erase_responses(df)

    def _flag(self, df: DataFrame, number: Column) -> DataFrame:
        return lookup_join(df.withColumn("number", number), self._private, ["number"])

    def _erase_responses(self, responses: DataFrame) -> DataFrame:
        """Mask private numbers in responses. An unparseable body is set to null if it may contain any."""
        df = responses.withColumn(
            "reply", with_pushdown_barrier(parse_response_body(col("body")))
        )
        reply_numbers = coalesce("reply.entries.phoneNumber", array())
        matches_df = self._flag(
            df, explode(array_union("numbers", reply_numbers))
        ).filter("hit")
        df = df.join(
            matches_df.groupBy("batch_id").agg(collect_set("number").alias("private")),
            "batch_id",
            "left",
        )

        def is_private(number: Column) -> Column:
            return array_contains("private", number)

        n_sent, n_in_reply = (
            size(F.filter(numbers, is_private))
            for numbers in (col("numbers"), reply_numbers)
        )
        should_drop_body = (n_sent > 0) & isnotnull("body") & isnull("reply")
        masked_body = _make_entry_eraser()(when(n_in_reply > 0, col("body")), "private")
        return df.withColumns(
            {
                "numbers": transform(
                    "numbers",
                    lambda number: when(is_private(number), ERASED).otherwise(number),
                ),
                "body": when(~should_drop_body, coalesce(masked_body, "body")),
                "n_erased": n_sent + n_in_reply + should_drop_body.cast("long"),
            }
        )


def _mask_column(df: DataFrame, column: str, mask: str | None) -> DataFrame:
    """Replace ``column`` with ``mask`` in rows flagged as ``hit``. Nulls are preserved."""
    to_mask = holds(col("hit") & (col(column) != ERASED))
    return df.withColumns(
        {
            column: when(to_mask, mask).otherwise(col(column)),
            "n_erased": to_mask.cast("long"),
        }
    )


def _make_entry_eraser() -> Callable[[Column, str], Column]:
    """Build a UDF that masks the given numbers in the entries of a valid response body.

    The JSON text is edited directly, because parsing and reserializing it would alter other values.
    """

    def mask_entries(body: str | None, numbers: list[str] | None) -> str | None:
        json_path: list[str | None] = []

        def replace_token(token: re.Match) -> str:
            bracket, value, colon = token.groups()
            if bracket:
                json_path[:] = [*json_path, None] if bracket in "[{" else json_path[:-1]
                return token[0]
            text = json.loads(value) if value.startswith('"') else value
            if colon:
                json_path[-1] = text
            is_private = (
                not colon
                and json_path == ["entries", None, "phoneNumber"]
                and text in numbers
            )
            return json.dumps(ERASED) if is_private else token[0]

        return body and re.sub(
            r'([\[\]{}])|("(?:[^"\\]|\\.)*+"|[^\s,\[\]{}]+)(\s*:)?', replace_token, body
        )

    return udf(mask_entries, "string", useArrow=True)
