"""Ingest the raw web request log into a clean table of call events."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when
from pyspark.sql.types import StructType

from ringbook import schemas
from ringbook.functions.events import EVENT_KEY, event_date
from ringbook.functions.logic import holds
from ringbook.functions.text import extract_form_field
from ringbook.operators.routing import decode_requests, is_post
from ringbook.sources.store import DATE_PARTITION_COLUMNS
from ringbook.sources.table import Table, collect_dates
from ringbook.streaming.job import StreamJob

STORED = "stored"


def classify_request() -> Column:
    """Return the rejection reason for a logged request, or ``stored`` if it yields a valid event."""
    body = col("body")
    return (
        when(~is_post(), "not_post")
        .when(~holds(body != ""), "no_body")
        .when(~holds(extract_form_field(body, "callerNumber") != ""), "no_caller")
        .otherwise(STORED)
    )


class RequestIngest(StreamJob):
    """Stores each request exactly once, either as a decoded event or as a raw row in quarantine."""

    name = "requests"
    schema = schemas.REQUESTS

    @property
    def events(self) -> Table:
        """The table of decoded events, partitioned by date."""
        event_schema = StructType(
            [*schemas.CALLBACKS, *schemas.columns(date=schemas.DATE)]
        )
        return self.store.table("events", event_schema, DATE_PARTITION_COLUMNS)

    def handle(self, batch: DataFrame) -> None:
        requests = batch.withColumns(
            {"date": event_date(), "reason": classify_request()}
        )
        dates = collect_dates(requests)
        events = decode_requests(requests.filter(col("reason") == STORED))
        self.events.append_missing(
            events.withColumn("date", event_date()), EVENT_KEY, dates
        )
        rejected = requests.filter(col("reason") != STORED).distinct()
        self.store.refused_requests.append_missing(rejected, EVENT_KEY, dates)

    def result(self) -> DataFrame:
        """Return the request count and the first and last timestamps per date and disposition."""
        accepted = self.events.read().select(
            "date", lit(STORED).alias("disposition"), "event_ts"
        )
        return (
            accepted.union(
                self.store.refused_requests.read().select("date", "reason", "event_ts")
            )
            .groupBy("date", "disposition")
            .agg(
                count("*").alias("n_events"),
                F.min("event_ts").alias("first_ts"),
                F.max("event_ts").alias("last_ts"),
            )
        )
