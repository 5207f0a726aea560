"""Readers for the input tables. Each is a ``NAME.parquet`` file or folder, read with its declared schema."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from ringbook import schemas
from ringbook.sources.folders import list_names

INPUT_SCHEMAS = {
    "patients": schemas.PATIENTS,
    "enrollments": schemas.ENROLLMENTS,
    "assignments": schemas.ASSIGNMENTS,
    "program_week": schemas.PROGRAM_WEEK,
    "calls": schemas.LEDGER,
    "ledger_changes": schemas.LEDGER_CHANGES,
    "responses": schemas.RESPONSES,
    "callbacks": schemas.CALLBACKS,
    "requests": schemas.REQUESTS,
    "runs": schemas.RUNS,
    "audio_files": schemas.AUDIO_FILES,
    "data_dictionary": schemas.DATA_DICTIONARY,
}


@dataclass(frozen=True)
class InputTables:
    """A folder of input tables. Index by name to read one, e.g. ``inputs["calls"]``."""

    spark: SparkSession
    folder: str

    def names(self) -> list[str]:
        """Return the names of the input tables present in the folder."""
        entries = list_names(self.spark, self.folder)
        return [name for name in INPUT_SCHEMAS if f"{name}.parquet" in entries]

    def path(self, name: str) -> str:
        """Return the path of a table."""
        return f"{self.folder.rstrip('/')}/{name}.parquet"

    def __getitem__(self, name: str) -> DataFrame:
        return self.spark.read.schema(INPUT_SCHEMAS[name]).parquet(self.path(name))

    def as_stored(self, name: str) -> DataFrame:
        """Read a table with the merged schema of its files, for validation against the declared schema."""
        return self.spark.read.option("mergeSchema", True).parquet(self.path(name))


def read(spark: SparkSession, folder: str, *names: str) -> tuple[DataFrame, ...]:
    """Read the named input tables from a folder, in the given order."""
    inputs = InputTables(spark, folder)
    return tuple(inputs[name] for name in names)
