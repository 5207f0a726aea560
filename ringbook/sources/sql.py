"""Run user-supplied Spark SQL statements against named tables."""

import re
from collections.abc import Callable, Mapping
from functools import partial
from pathlib import Path

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from ringbook.errors import StatementError
from ringbook.sources.inputs import InputTables
from ringbook.sources.store import Store

type Readers = Mapping[str, Callable[[], DataFrame]]


def get_table_readers(
    inputs: InputTables | None = None, store: Store | None = None
) -> Readers:
    """Return a reader for each input and stored table. A stored table shadows an input of the same name."""
    input_readers = (
        {name: partial(inputs.__getitem__, name) for name in inputs.names()}
        if inputs
        else {}
    )
    return input_readers | (
        {name: table.read for name, table in store.tables().items()} if store else {}
    )


def run_statement(
    spark: SparkSession,
    readers: Readers,
    file: str | Path | None = None,
    text: str | None = None,
    parameters: Mapping[str, object] | None = None,
) -> DataFrame:
    """Run the SQL statement in ``file``, or ``text`` if no file is given.

    Referenced tables are read in their current state through ``readers`` and registered as temp views only
    during analysis. ``parameters`` are bound to ``:name`` markers, so values are never interpolated into the SQL.
    """
    if file is not None:
        text = Path(file).read_text(encoding="utf-8")
    if text is None:
        raise StatementError("name a statement file or give the statement as text")
    tokens = set(re.findall(r"\w+", text.lower()))
    referenced_tables = [name for name in readers if name.lower() in tokens]
    try:
        for name in referenced_tables:
            readers[name]().createOrReplaceTempView(name)
        return spark.sql(text.strip(), args=dict(parameters or {}))
    except AnalysisException as error:
        if error.getCondition() != "TABLE_OR_VIEW_NOT_FOUND":
            raise
        missing_table = error.getMessageParameters()["relationName"]
        raise StatementError(
            f"there is no table {missing_table}, only {', '.join(sorted(readers))}"
        ) from error
    finally:
        for name in referenced_tables:
            spark.catalog.dropTempView(name)
