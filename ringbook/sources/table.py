"""A Parquet table that supports reads, partition overwrites and upserts by key.

Writes go through Spark's own writer, which commits files only after every task has succeeded, so a lost
executor never leaves a partial write behind. A table supports one writer at a time. A DataFrame that was read
before a write references replaced files: read the table again, or checkpoint the DataFrame first.

Upserts are merge-on-read. Each one writes a small delta (an "amendment") to a hidden directory with a sequence
number, such as ``date=2024-01-15/.by_uuid=3``, and ``read`` applies the deltas with one join. Deltas are stored
inside their partition, so overwriting a partition also removes its deltas.
"""

import secrets
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, count, isnull, lit, when
from pyspark.sql.types import StructType

from ringbook import staging
from ringbook.errors import RingbookError, UnfinishedWriteError
from ringbook.functions.calendar import is_on_dates
from ringbook.functions.logic import named
from ringbook.operators.joins import anti_join
from ringbook.sources.folders import (
    find,
    is_committed,
    list_names,
    rename_path,
    get_partition_columns,
    get_total_size,
)
from ringbook.staging import StagedRows, stage

# Without a shuffle, each task writes one file per date. Up to this many dates, that is cheaper than shuffling.
SMALL_DATE_COUNT = 4

# Estimated ratio of the in-memory size of the rows' keys to the size of their Parquet files.
_DECOMPRESSION_FACTOR = 8

_AMENDED_BY, _WITHDRAWN = ".by_", "_withdrawn"
_SUCCESS_MARKER_KEY = "mapreduce.fileoutputcommitter.marksuccessfuljobs"


def count_by_date(rows: DataFrame) -> dict[date, int]:
    """Return the row count per date. Safe to collect, as the result has only one entry per date."""
    return dict(rows.groupBy("date").count().dropna().collect())


def collect_dates(rows: DataFrame) -> list[date]:
    """Return the distinct dates in ``rows``, sorted."""
    return sorted(count_by_date(rows))


def _has_many_dates(dates: Collection[date] | None) -> bool:
    return dates is None or len(dates) > SMALL_DATE_COUNT


def _get_key_and_max_sequence(
    delta_files: list[str], key: str | None = None
) -> tuple[str, int]:
    """Return the key column shared by the delta files and their highest sequence number."""
    key_sequence_pairs = [
        path.split("/")[-2].removeprefix(_AMENDED_BY).split("=") for path in delta_files
    ]
    keys = {name for name, _ in key_sequence_pairs} | ({key} if key else set())
    if len(keys) > 1:
        raise RingbookError(
            f"a table cannot be amended by {' and '.join(sorted(keys))}; compact it first"
        )
    return keys.pop(), max(
        (int(sequence) for _, sequence in key_sequence_pairs), default=0
    )


@dataclass(frozen=True)
class Table:
    """A Parquet table stored under ``path``. If ``schema`` is omitted, it is inferred from the files."""

    spark: SparkSession
    path: str
    schema: StructType | None = None
    partitions: tuple[str, ...] = ()

    def exists(self) -> bool:
        """Return whether the table contains any data."""
        return bool(list_names(self.spark, self.path))

    def dates(self) -> list[date]:
        """List the date partitions. Requires ``date`` to be the first partition column."""
        names = list_names(self.spark, self.path)
        return [
            date.fromisoformat(name.removeprefix("date="))
            for name in names
            if name.startswith("date=")
        ]

    def read(self, dates: Collection[date] | None = None) -> DataFrame:
        """Read the whole table, or only the given dates. Other partitions are pruned before file listing."""
        if self._unfinished_writes() or is_committed(self.spark, self._spare.path):
            raise UnfinishedWriteError(
                f"{self.path} is being changed; if no job is running, recover the table"
            )
        rows = self._scan(dates)
        if delta_files := self._amendments(dates):
            key, max_sequence = _get_key_and_max_sequence(delta_files)
            sequence = named(f"{_AMENDED_BY}{key}")
            schema = (
                StructType([*rows.schema])
                .add(_WITHDRAWN, "boolean")
                .add(f"{_AMENDED_BY}{key}", "long")
            )
            deltas = (
                self.spark.read.option("basePath", self.path)
                .schema(schema)
                .parquet(*delta_files)
            )
            merge_keys = [*self.partitions, key]
            # Rows with a null key never replace other rows, so keep them from every delta.
            is_latest = sequence == F.max(sequence).over(
                Window.partitionBy(*merge_keys, when(isnull(key), sequence))
            )
            latest = (
                deltas.withColumn("_is_last", is_latest).filter("_is_last")
                if max_sequence > 1
                else deltas
            )
            is_small = (
                get_total_size(self.spark, self._amendment_pattern(dates))
                * _DECOMPRESSION_FACTOR
                <= staging.BROADCAST_BYTES
            )
            rows = (
                latest.filter(isnull(_WITHDRAWN))
                .to(rows.schema)
                .unionByName(anti_join(rows, deltas, merge_keys, is_small))
            )
        return rows

    def append(self, rows: DataFrame, dates: Collection[date] | None = None) -> None:
        """Append rows with new keys. Passing the ``dates`` they cover can avoid a shuffle."""
        if delta_files := self._amendments(dates):
            # A delta may contain a tombstone for one of these keys, which would mask a plain append.
            self.amend(rows, _get_key_and_max_sequence(delta_files)[0], dates)
        else:
            self._write(self._arranged(rows, _has_many_dates(dates)), "append")

    def amend(
        self,
        rows: DataFrame,
        key: str,
        dates: Collection[date] | None = None,
        withdrawn: DataFrame | None = None,
    ) -> int:
        """Upsert ``rows`` by ``key`` and partition, and return the number of rows upserted.

        Existing rows that match ``withdrawn`` on key and partition are deleted. Both inputs may read from this table.
        Only the changes are written.
        """
        delta = self._arranged(rows, regroup=False)
        target = self
        observation = Observation()
        row_count = count("*")
        if self.exists():
            sequence_col = f"{_AMENDED_BY}{key}"
            sequence = _get_key_and_max_sequence(self._amendments(dates), key)[1] + 1
            tombstones = (delta.limit(0) if withdrawn is None else withdrawn).select(
                *self.partitions, key
            )
            delta = delta.unionByName(
                tombstones.withColumn(_WITHDRAWN, lit(True)), allowMissingColumns=True
            )
            delta = delta.withColumn(sequence_col, lit(sequence))
            row_count = row_count - count(_WITHDRAWN)
            target = replace(self, partitions=(*self.partitions, sequence_col))
        if self.partitions and _has_many_dates(dates):
            delta = delta.hint("rebalance", *self.partitions)
        target._write(delta.observe(observation, row_count.alias("n")), "append")
        return observation.get["n"]

    def append_missing(
        self, rows: DataFrame, key: Sequence[str], dates: Collection[date] | None = None
    ) -> None:
        """Append only the rows whose key is not in the table yet, which makes the write idempotent.

        ``rows`` must be unique by ``key``. If given, ``dates`` must cover every date on which the keys can occur.
        """
        existing = replace(self, schema=self.schema or rows.schema.toNullable()).read(
            dates
        )
        self.append(rows.join(existing, list(key), "left_anti"), dates)

    def overwrite(self, rows: DataFrame, regroup: bool = True) -> None:
        """Overwrite the whole table with ``rows``, which may read from this table.

        Spark clears the target directory before writing, so an existing table is only modified once the new rows
        are fully written to a temporary copy. ``recover`` can complete an interrupted overwrite from that copy.

        Set ``regroup=False`` to skip the shuffle; each task then writes one file per partition it contains.
        """
        rows = self._arranged(rows, regroup)
        if not self.exists():
            self._write_anew(rows)
            return
        temp_table = replace(self._spare, schema=rows.schema.toNullable())
        temp_table._write_anew(rows)
        self._take_over(temp_table)

    def replace_partitions(self, rows: DataFrame, regroup: bool = True) -> None:
        """Dynamically overwrite the partitions present in ``rows``, which may read from this table.

        Set ``regroup=False`` to skip the shuffle when the rows come directly from a scan of the table.
        """
        if not self.partitions:
            raise RingbookError(f"{self.path} has no partitions to replace")
        self._write(
            self._arranged(rows, regroup), "overwrite", partitionOverwriteMode="dynamic"
        )

    def replace_dates(
        self, rows: DataFrame, dates: Collection[date], regroup: bool = True
    ) -> None:
        """Overwrite the given date partitions with ``rows``, clearing any that receive no rows."""
        observation = Observation()
        rows = self._arranged(rows, regroup and _has_many_dates(dates))
        self.replace_partitions(
            rows.observe(observation, collect_set("date").alias("dates")), regroup=False
        )
        if empty_dates := set(dates).difference(observation.get["dates"]):
            for day in sorted(empty_dates.intersection(self.dates())):
                replace(self, path=self._folder(day)).clear()

    def clear(self, committed: bool = True) -> None:
        """Truncate the table. A ``_SUCCESS`` marker is written only if ``committed`` is true."""
        empty_df = self.spark.createDataFrame([], "part int, value int").filter(
            lit(False)
        )
        replace(self, partitions=("part",))._write_anew(
            empty_df, **{_SUCCESS_MARKER_KEY: str(committed).lower()}
        )

    def merge(
        self, changes: StagedRows, merge_fn: Callable[[DataFrame, DataFrame], DataFrame]
    ) -> None:
        """Overwrite the date partitions affected by ``changes`` with ``merge_fn(existing rows, changes)``.

        Small change sets are broadcast, so the existing rows are rewritten without a shuffle.
        """
        if changes.dates:
            merged = merge_fn(self.read(changes.dates), changes.join_side)
            self.replace_dates(merged, changes.dates, regroup=not changes.is_small)

    def recover(self) -> None:
        """Complete a write that was interrupted during its commit.

        The rows are rewritten from the temporary copy or Spark's staging directory, where they are already
        complete. No job may use the table during recovery.
        """
        if is_committed(self.spark, self._spare.path):
            table = replace(
                self, partitions=get_partition_columns(self.spark, self._spare.path)
            )
            table._take_over(table._spare)
        for staging_dir in self._unfinished_writes():
            if partitions := get_partition_columns(self.spark, staging_dir):
                pending = Table(self.spark, staging_dir, self.schema, partitions)
                replace(pending, path=self.path).replace_partitions(
                    pending.read(), regroup=False
                )
            rename_path(
                self.spark, f"{staging_dir}/_SUCCESS", f"{staging_dir}/_RECOVERED"
            )

    @property
    def _spare(self) -> "Table":
        return Table(self.spark, f"{self.path}.spare", self.schema, self.partitions)

    def _take_over(self, temp_table: "Table") -> None:
        if temp_table.exists():
            self._write_anew(temp_table._scan(None))
        else:
            self.clear()
        rename_path(
            self.spark, f"{temp_table.path}/_SUCCESS", f"{temp_table.path}/_TAKEN"
        )
        temp_table.clear(committed=False)

    def _scan(self, dates: Collection[date] | None) -> DataFrame:
        if dates is None:
            paths = [self.path] if self.exists() else []
        else:
            paths = [
                self._folder(day)
                for day in sorted(set(dates).intersection(self.dates()))
            ]
        if not paths:
            if self.schema is None:
                raise RingbookError(
                    f"{self.path} holds no such rows and declares no schema"
                )
            return self.spark.createDataFrame([], self.schema).filter(lit(False))
        reader = self.spark.read.option("basePath", self.path)
        if self.schema is None:
            return reader.option("mergeSchema", True).parquet(*paths)
        return reader.schema(self.schema).parquet(*paths).to(self.schema)

    def _amendments(self, dates: Collection[date] | None) -> list[str]:
        """List the delta files for the whole table or for the given dates."""
        return find(self.spark, self._amendment_pattern(dates))

    def _amendment_pattern(self, dates: Collection[date] | None) -> str:
        partition_globs = [f"{name}=*" for name in self.partitions]
        if dates is not None and partition_globs[:1] == ["date=*"]:
            partition_globs[0] = f"date={{{','.join(map(str, dates))}}}"
        return "/".join([self.path, *partition_globs, f"{_AMENDED_BY}*", "part-*"])

    def _unfinished_writes(self) -> list[str]:
        markers = find(self.spark, f"{self.path}/.spark-staging-*/_SUCCESS")
        return [marker.removesuffix("/_SUCCESS") for marker in markers]

    def _folder(self, day: date) -> str:
        return f"{self.path}/date={day.isoformat()}"

    def _arranged(self, rows: DataFrame, regroup: bool = True) -> DataFrame:
        if self.schema is not None and rows.columns != self.schema.names:
            rows = rows.select(*map(named, self.schema.names))
        # Rebalancing avoids small files while still splitting skewed partitions across tasks.
        return (
            rows.hint("rebalance", *self.partitions)
            if regroup and self.partitions
            else rows
        )

    def _write_anew(self, rows: DataFrame, **options: str) -> None:
        self._write(rows, "overwrite", partitionOverwriteMode="static", **options)

    def _write(self, rows: DataFrame, mode: str, **options: str) -> None:
        # Randomise the attempt ID: a job commit picks up all completed tasks with that ID, even a killed write's.
        options["mapreduce.job.application.attempt.id"] = str(secrets.randbelow(2**31))
        rows.write.options(**options).partitionBy(*self.partitions).parquet(
            self.path, mode=mode, compression="zstd"
        )


@dataclass(frozen=True, kw_only=True)
class LazyTableCopy(Table):
    """A date-partitioned, copy-on-write table initialised from ``origin``.

    The source rows are materialised together with the first change, which avoids writing them twice. Rows
    unaffected by an upsert are copied without a shuffle.
    """

    origin: DataFrame

    def read(self, dates: Collection[date] | None = None) -> DataFrame:
        if self._is_stored():
            return super().read(dates)
        return self.origin if dates is None else self.origin.filter(is_on_dates(dates))

    def append(self, rows: DataFrame, dates: Collection[date] | None = None) -> None:
        if self._is_stored():
            super().append(rows, dates)
        else:
            self.replace_dates(rows, dates=())

    def amend(
        self,
        rows: DataFrame,
        key: str,
        dates: Collection[date] | None = None,
        withdrawn: DataFrame | None = None,
    ) -> int:
        if self._is_stored():
            return super().amend(rows, key, dates, withdrawn)
        upserts = stage(self._arranged(rows, regroup=False))
        merge_keys = [*self.partitions, key]
        changed = (
            upserts
            if withdrawn is None
            else stage(
                upserts.rows.select(*merge_keys).union(withdrawn.select(*merge_keys))
            )
        )
        unchanged = anti_join(self.origin, changed.rows, merge_keys, changed.is_small)
        self.overwrite(
            self._arranged(upserts.rows, _has_many_dates(upserts.dates)).unionByName(
                unchanged
            ),
            regroup=False,
        )
        return upserts.count

    def replace_partitions(self, rows: DataFrame, regroup: bool = True) -> None:
        if self._is_stored():
            super().replace_partitions(rows, regroup)
        else:
            self.replace_dates(rows, collect_dates(rows))

    def replace_dates(
        self, rows: DataFrame, dates: Collection[date], regroup: bool = True
    ) -> None:
        if self._is_stored():
            super().replace_dates(rows, dates, regroup)
        else:
            self.overwrite(
                self.origin.filter(~is_on_dates(dates)).unionByName(
                    rows, allowMissingColumns=True
                )
            )

    def _is_stored(self) -> bool:
        return is_committed(self.spark, self.path) or self.exists()
