"""Route each call event to an action: play a message, reject the call or record its end."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, count, lit, struct, when

from ringbook import programme, schemas
from ringbook.functions.events import event_date, is_end, is_inbound
from ringbook.functions.ledger import CALL_KEY, current_slot
from ringbook.functions.messages import AUDIO_KEYS, audio_key, audio_key_from_filename
from ringbook.functions.text import extract_form_field
from ringbook.operators.joins import lookup_join


def is_post() -> Column:
    """Return whether the logged request is a POST, the only method that carries call events."""
    return col("method") == "POST"


def decode_requests(requests: DataFrame) -> DataFrame:
    """Parse and deduplicate the call events in a raw web log."""
    fields = (
        extract_form_field(col("body"), name).alias(name)
        for name in schemas.EVENT_FIELDS
    )
    return requests.filter(is_post()).select("event_id", "event_ts", *fields).distinct()


def with_call_key(events: DataFrame) -> DataFrame:
    """Add ``date`` and ``phone``, the keys for joining events to the ledger."""
    return events.withColumns({"date": event_date(), "phone": col("callerNumber")})


def with_cutover(df: DataFrame, runs: DataFrame) -> DataFrame:
    """Add ``cutover_ts``: the start time of the afternoon run on the row's date, or null if there was none."""
    # Safe to broadcast: there is at most one run per calendar day.
    return df.join(broadcast(runs.select("date", "cutover_ts")), "date", "left")


def filter_events_by_call_key(events: DataFrame, call_keys: DataFrame) -> DataFrame:
    """Return the distinct events matching a date and phone in ``call_keys``, with its columns added.

    The join is null-safe, so a null phone matches events without a caller number.
    """
    join_key = struct(*CALL_KEY).alias("key")
    keyed_events = with_call_key(events).select(*events.columns, join_key)
    return (
        lookup_join(keyed_events, call_keys.select("*", join_key), ["key"], "inner")
        .drop("key", "phone")
        .distinct()
    )


def with_added_flag(calls: DataFrame, initial_ledger: DataFrame) -> DataFrame:
    """Add ``is_added``, true for calls not in ``initial_ledger``, so that a number's existing calls rank first."""
    existing_calls = initial_ledger.select("uuid", lit(False).alias("is_added"))
    return calls.join(existing_calls, "uuid", "left").fillna({"is_added": True})


def build_caller_lookup(calls: DataFrame, *detail_cols: str) -> DataFrame:
    """Return the number of actual calls per date and phone, with the ``detail_cols`` of the first call.

    Calls are ordered by ``is_added``, if that column exists, and then by ``uuid``.
    """
    dialled_calls = calls.filter("actual_call")
    n_matches = count("*").alias("n_matches")
    if not detail_cols:
        return dialled_calls.groupBy(*CALL_KEY).agg(n_matches)
    order_cols = [name for name in ("is_added", "uuid") if name in calls.columns]
    return (
        dialled_calls.withColumn(
            "ranked", struct(*order_cols, struct(*detail_cols).alias("details"))
        )
        .groupBy(*CALL_KEY)
        .agg(n_matches, F.min("ranked").alias("first"))
        .select(*CALL_KEY, "n_matches", "first.details.*")
    )


def resolve_assets(df: DataFrame, audio_files: DataFrame) -> DataFrame:
    """Add ``existed``, whether ``audio_key`` has an audio file, and ``played_key``, which uses the fallback if not."""
    # Safe to broadcast: at most one row per known audio key remains, however many files the directory contains.
    available_audio = (
        audio_files.select(
            audio_key_from_filename(col("file_name")).alias("audio_key"),
            lit(True).alias("existed"),
        )
        .filter(col("audio_key").isin(*AUDIO_KEYS))
        .distinct()
    )
    has_audio = col("existed").isNotNull()
    played_key = when(has_audio, col("audio_key")).otherwise(
        programme.FALLBACK_AUDIO_KEY
    )
    joined = df.join(broadcast(available_audio), "audio_key", "left")
    return joined.select(
        *df.columns, has_audio.alias("existed"), played_key.alias("played_key")
    )


def build_message_lookup(calls: DataFrame, audio_files: DataFrame) -> DataFrame:
    """Build a caller lookup with each number's message and the ``slot`` that its events update."""
    enriched_calls = calls.withColumns(
        {"slot": current_slot(), "audio_key": audio_key()}
    )
    return resolve_assets(
        build_caller_lookup(enriched_calls, "slot", "audio_key"), audio_files
    )


def match_events(events: DataFrame, caller_lookup: DataFrame) -> DataFrame:
    """Left join events to the output of ``build_caller_lookup``. Unmatched events get an ``n_matches`` of 0."""
    matched = lookup_join(with_call_key(events), caller_lookup, CALL_KEY)
    return matched.withColumn("n_matches", coalesce("n_matches", lit(0)))


def route(has_audio: Column | bool = True) -> Column:
    """Return the route for a matched event. A message plays only if exactly one actual call matches."""
    n_matches = col("n_matches")
    return (
        when(is_end(), when(n_matches > 0, "end_recorded").otherwise("end_unmatched"))
        .when(is_inbound(), "reject_inbound")
        .when(n_matches == 0, "reject_unknown")
        .when(n_matches > 1, "reject_ambiguous")
        .when(lit(has_audio), "play")
        .otherwise("play_fallback")
    )


def route_events(
    events: DataFrame, calls: DataFrame, audio_files: DataFrame
) -> DataFrame:
    """Add each event's ``route`` and target ``slot``, plus the message columns for play routes.

    ``audio_key`` is the intended message, even when ``played_key`` is the fallback.
    """
    routed = match_events(events, build_message_lookup(calls, audio_files)).withColumn(
        "route", route(col("existed"))
    )
    is_play = col("route").startswith("play")
    message_cols = (
        when(is_play, col(name)).alias(name)
        for name in ("audio_key", "existed", "played_key")
    )
    return routed.select(
        *events.columns, "date", "n_matches", "slot", "route", *message_cols
    )
