"""The file-based table store, which is the only state shared between jobs."""

import logging
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ringbook import schemas
from ringbook.errors import RingbookError
from ringbook.session import new_scratch_path
from ringbook.sources.folders import (
    claim_folder,
    path_exists,
    is_committed,
    list_names,
    create_marker_file,
    get_partition_columns,
)
from ringbook.sources.table import LazyTableCopy, Table

log = logging.getLogger(__name__)

DATE_PARTITION_COLUMNS = ("date",)
STORE_MARKER_FILE = "_ringbook_store"
LEDGER_TABLE = "ledger"

# Folders that hold streaming checkpoints and incoming files rather than tables.
_NON_TABLE_FOLDERS = ("positions", "inbox", "waiting")


@dataclass(frozen=True)
class Store:
    """Tables, models and streaming checkpoints under a single root folder.

    The root must be new, empty or an existing store, so that jobs can only overwrite data written by jobs.
    If ``origin`` is given, the ledger is initialised as a copy of it, so that jobs can be tested safely.
    """

    spark: SparkSession
    root: str
    origin: DataFrame | None = None

    def __post_init__(self) -> None:
        claim_folder(self.spark, self.root, STORE_MARKER_FILE)

    @classmethod
    def scratch(cls, spark: SparkSession, origin: DataFrame | None = None) -> Self:
        """Create a scratch store under the session's checkpoint directory."""
        return cls(spark, new_scratch_path(spark, "store"), origin)

    def path(self, *parts: str) -> str:
        """Build a path under the root. Each part must be a valid identifier, which prevents path traversal."""
        if not parts or not all(part.isidentifier() for part in parts):
            raise RingbookError(f"not a plain name: {'/'.join(parts)!r}")
        return "/".join([self.root.rstrip("/"), *parts])

    def table(
        self,
        name: str,
        schema: StructType | None = None,
        partitions: tuple[str, ...] = (),
    ) -> Table:
        """Return a handle to the named table, which need not exist yet."""
        return Table(self.spark, self.path(name), schema, partitions)

    def stored(self, name: str) -> Table:
        """Return the named table with its schema and partition columns inferred from its files."""
        return self.table(
            name, partitions=get_partition_columns(self.spark, self.path(name))
        )

    def tables(self) -> dict[str, Table]:
        """Return all stored tables by name. Nested tables are prefixed with their folder, e.g. ``quarantine_plan``."""

        def discover_tables(
            folder: str, names: list[str]
        ) -> Iterator[tuple[str, Table]]:
            for name in names:
                path, name = f"{folder}/{name}", name.removesuffix(".parquet")
                entries = list_names(self.spark, path) if name.isidentifier() else []
                if any(entry.startswith("part-") or "=" in entry for entry in entries):
                    yield name, Table(
                        self.spark, path, None, get_partition_columns(self.spark, path)
                    )
                else:
                    yield from (
                        (f"{name}_{child_name}", table)
                        for child_name, table in discover_tables(path, entries)
                    )

        names = [
            name
            for name in list_names(self.spark, self.root)
            if name not in _NON_TABLE_FOLDERS
        ]
        return dict(discover_tables(self.root.rstrip("/"), names)) | {
            LEDGER_TABLE: self.ledger,
            "outbox": self.outbox,
        }

    def quarantine(self, name: str, partitions: tuple[str, ...] = ()) -> Table:
        """Return the quarantine table for a job's rejected rows, each stored with its ``reason``."""
        return Table(self.spark, self.path("quarantine", name), None, partitions)

    def save(
        self, name: str, df: DataFrame, partitions: tuple[str, ...] = ()
    ) -> DataFrame:
        """Overwrite the named table with ``df`` and read it back."""
        table = self.table(name, df.schema.toNullable(), partitions)
        table.overwrite(df)
        return table.read()

    def snapshot(self, name: str, df: DataFrame) -> DataFrame:
        """Read the named snapshot, first creating it from ``df`` if it has not been committed yet."""
        table = Table(self.spark, self.path("snapshots", name), df.schema.toNullable())
        if not is_committed(self.spark, table.path):
            table.overwrite(df)
        return table.read()

    def attempt(
        self, name: str, df: DataFrame, process: Callable[[DataFrame], None]
    ) -> bool:
        """Run ``process`` on the named snapshot of ``df``, unless this attempt has already completed.

        An interrupted attempt is retried from its snapshot. A completed attempt is skipped, since rerunning it
        would revert later changes. Returns whether ``process`` was run.
        """
        marker_path = f"{self.path('snapshots', name)}/_FINISHED"
        if path_exists(self.spark, marker_path):
            log.warning(
                "the attempt %s has finished before; name a new one to run it again",
                name,
            )
            return False
        process(self.snapshot(name, df))
        create_marker_file(self.spark, marker_path)
        return True

    @property
    def ledger(self) -> Table:
        """The call ledger, with one row per patient and date on the call list."""
        if self.origin is None:
            return self.table(LEDGER_TABLE, schemas.LEDGER, DATE_PARTITION_COLUMNS)
        return LazyTableCopy(
            self.spark,
            self.path(LEDGER_TABLE),
            schemas.LEDGER,
            DATE_PARTITION_COLUMNS,
            origin=self.origin,
        )

    @property
    def outbox(self) -> Table:
        """The phone numbers submitted for dialling."""
        return self.table("outbox", schemas.OUTBOX, ("date", "slot"))

    @property
    def applied(self) -> Table:
        """The acks and call outcomes already applied to the ledger, per date and phone.

        The ledger does not store their IDs, which are needed to stop late-arriving older messages from
        overwriting them. Events in ``routed_events`` are not duplicated here.
        """
        return self.table("applied", schemas.APPLIED_ACTIVITY, DATE_PARTITION_COLUMNS)

    @property
    def routed_events(self) -> Table:
        """Deduplicated call events, each with the routing decision made on arrival."""
        return self.table(
            "routed_events", schemas.ROUTED_EVENTS, DATE_PARTITION_COLUMNS
        )

    @property
    def refused_requests(self) -> Table:
        """Quarantined raw requests that did not produce a call event."""
        return Table(
            self.spark,
            self.path("quarantine", "requests"),
            schemas.QUARANTINED_REQUESTS,
            DATE_PARTITION_COLUMNS,
        )
