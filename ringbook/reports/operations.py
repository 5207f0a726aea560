"""Reports on daily call operations, computed from the ledger."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    date_sub,
    explode,
    greatest,
    lag,
    last,
    lit,
    row_number,
    sha2,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from ringbook.functions.calendar import week_of_date
from ringbook.functions.events import answered
from ringbook.functions.ledger import (
    CALL_KEY,
    SLOT_FIELDS,
    awaits_first_attempt,
    is_completed,
    is_completed_in_slot,
    has_end_status,
    is_missed_visit,
    needs_retry,
    read_slot,
)
from ringbook.functions.logic import any_of, holds, true_condition_names
from ringbook.functions.messages import AUDIO_KEYS, audio_key, audio_key_parts
from ringbook.operators.joins import lookup_join
from ringbook.operators.replay import replay_activity
from ringbook.operators.routing import resolve_assets
from ringbook.operators.sequences import exact_median
from ringbook.programme import AFTERNOON, CALL_TYPES, MORNING, SLOTS

_TOTAL_SECONDS_TYPE = "decimal(28,3)"


def _any_slot_equals(field: str, value: bool = True) -> Column:
    return any_of(col(f"{slot}_{field}") == value for slot in SLOTS)


def compute_control_totals(calls: DataFrame) -> DataFrame:
    """Compute control totals per date for reconciling a stored ledger with its source."""
    seconds = zeroifnull("morning_duration") + zeroifnull("afternoon_duration")
    return calls.groupBy("date").agg(
        count("*").alias("n_rows"),
        count_distinct("pid").alias("n_patients"),
        count_if("actual_call").alias("n_actual"),
        count("note").alias("n_notes"),
        F.sum(seconds).cast(_TOTAL_SECONDS_TYPE).alias("seconds"),
        F.max(greatest("morning_endtime", "afternoon_endtime")).alias("last_end"),
    )


def run_counts(calls: DataFrame, runs: DataFrame) -> DataFrame:
    """Count the logged patients and each run's pending calls per date."""
    daily_counts = calls.groupBy("date").agg(
        count("*").alias("n_logged"),
        count_if("actual_call").alias("n_actual"),
        count_if(awaits_first_attempt()).alias("n_unacknowledged"),
        count_if(needs_retry()).alias("n_to_retry"),
        count_if(needs_retry() & (col("curr_call") == AFTERNOON)).alias("n_switched"),
    )
    afternoon_runs = runs.select("date", lit(True).alias("afternoon_ran"))
    return daily_counts.join(afternoon_runs, "date", "full").fillna(0).fillna(False)


def compute_ledger_drift(
    calls: DataFrame, activity: DataFrame, runs: DataFrame
) -> DataFrame:
    """Count values that replaying ``aggregate_logged_activity`` output would fill or overwrite, per date and column."""
    replay_columns = [
        "curr_call",
        *(f"{slot}_{field}" for slot in SLOTS for field in SLOT_FIELDS),
    ]
    before = col("before")
    replayed = replay_activity(
        calls.filter("actual_call").withColumn("before", struct(*replay_columns)),
        activity,
        runs,
    )
    was_null_flags = (
        when(~before[name].eqNullSafe(col(name)), before[name].isNull()).alias(name)
        for name in replay_columns
    )
    return (
        replayed.select("date", *was_null_flags)
        .unpivot("date", replay_columns, "column_name", "was_empty")
        .groupBy("date", "column_name")
        .agg(
            count_if("was_empty").alias("n_filled"),
            count_if(~col("was_empty")).alias("n_overwritten"),
        )
        .filter(col("n_filled") + col("n_overwritten") > 0)
    )


def unpivot_call_attempts(calls: DataFrame) -> DataFrame:
    """Unpivot the morning and afternoon columns of the ledger's actual calls into one row per attempt."""
    has_afternoon_data = any_of(
        col(f"afternoon_{field}").isNotNull() for field in SLOT_FIELDS
    )
    was_retried = (col("curr_call") != MORNING) | has_afternoon_data
    slots = when(was_retried, lit(list(SLOTS))).otherwise(lit([MORNING]))
    fields = (
        read_slot(col("slot"), field).alias(field.removeprefix("at_"))
        for field in SLOT_FIELDS
    )
    attempts = calls.filter("actual_call").withColumn("slot", explode(slots))
    return attempts.select("uuid", "slot", "pid", "date", "phone", *fields)


def compute_daily_funnel(calls: DataFrame) -> DataFrame:
    """Compute the call funnel (logged, dialled, queued, answered, completed) per date and site."""
    stages = {
        "n_dialled": lit(True),
        "n_queued": _any_slot_equals("at_queued"),
        "n_answered": _any_slot_equals("answer"),
        "n_completed": is_completed(),
        "n_retried": col("curr_call") == AFTERNOON,
        "n_fallback": _any_slot_equals("audio_file_existed", False),
    }
    count_exprs = (
        count_if(col("actual_call") & condition).alias(name)
        for name, condition in stages.items()
    )
    funnel = calls.groupBy("date", "site").agg(
        count("*").alias("n_logged"), *count_exprs
    )
    return funnel.withColumn("completion_rate", try_divide("n_completed", "n_dialled"))


def compute_weekly_reach(calls: DataFrame) -> DataFrame:
    """Roll up patients reached and airtime by week, site and call type, with exact subtotals at every ``level``.

    A plain rollup with three distinct counts would shuffle each row sixteen times. Instead, each patient's or
    phone's grouping keys are sorted and tagged with the coarsest rollup level at which they start a new group.
    The distinct counts then reduce to sums. No window partition has more rows than the report has groups.
    """
    group_cols = ["week", "site", "call_type"]
    seconds = sum(greatest(f"{slot}_duration", lit(0)) for slot in SLOTS)
    dialled = calls.filter("actual_call").withColumn("week", week_of_date(col("date")))
    group_key = struct(*group_cols)

    def build_window(partition_col: str) -> WindowSpec:
        return Window.partitionBy(partition_col).orderBy(*group_cols)

    def get_first_changed_level(previous_key: Column) -> Column:
        level = when(previous_key.isNull(), 0)
        for depth, name in enumerate(group_cols, start=1):
            level = level.when(previous_key[name] != col(name), depth)
        return level

    preceding_window = build_window("pid").rowsBetween(Window.unboundedPreceding, -1)
    patients = (
        dialled.groupBy("pid", *group_cols)
        .agg(
            count("*").alias("n"),
            F.sum(seconds).alias("seconds"),
            bool_or(is_completed()).alias("reached"),
        )
        .withColumn("previous", lag(group_key).over(build_window("pid")))
        .withColumn(
            "previous_reached",
            last(when(col("reached"), group_key), ignorenulls=True).over(
                preceding_window
            ),
        )
        .withColumn("n_patients", get_first_changed_level(col("previous")))
        .withColumn(
            "n_reached",
            when(col("reached"), get_first_changed_level(col("previous_reached"))),
        )
    )
    phones = (
        dialled.select("phone", *group_cols)
        .distinct()
        .withColumn("previous", lag(group_key).over(build_window("phone")))
        .withColumn("n_phones", get_first_changed_level(col("previous")))
    )

    distinct_count_cols = ["n_patients", "n_phones", "n_reached"]
    level = col("level")
    return (
        patients.unionByName(phones, allowMissingColumns=True)
        .groupBy(*group_cols, *distinct_count_cols)
        .agg(
            count("*").alias("n_cells"),
            F.sum("n").alias("n"),
            F.sum("seconds").alias("seconds"),
        )
        .withColumn("level", explode(lit(list(range(len(group_cols) + 1)))))
        .groupBy(
            "level",
            *(
                when(level > i, col(name)).alias(name)
                for i, name in enumerate(group_cols)
            ),
        )
        .agg(
            F.sum("n").alias("n_calls"),
            *(
                zeroifnull(F.sum(when(col(name) <= level, col("n_cells")))).alias(name)
                for name in distinct_count_cols
            ),
            F.sum("seconds").cast(_TOTAL_SECONDS_TYPE).alias("seconds"),
        )
    )


def compute_retry_yield(calls: DataFrame) -> DataFrame:
    """Compute afternoon retry success metrics by morning failure type and phone type."""
    morning_queued = col("morning_at_queued")
    fallback_result = (
        when(morning_queued, "no_outcome")
        .when(~morning_queued, "not_queued")
        .otherwise("no_ack")
    )
    retried = calls.filter(
        col("actual_call") & col("afternoon_at_queued").isNotNull()
    ).withColumn("morning_result", coalesce("morning_endstatus", fallback_result))
    group_cols = ["morning_result", "phone_type"]
    medians = exact_median(
        retried.filter(is_completed_in_slot(AFTERNOON)),
        group_cols,
        "afternoon_duration",
        "median_seconds",
    )
    return (
        retried.groupBy(*group_cols)
        .agg(
            count("*").alias("n_retried"),
            count_if("afternoon_at_queued").alias("n_queued"),
            count_if(is_completed_in_slot(AFTERNOON)).alias("n_completed"),
        )
        .withColumn("completion_rate", col("n_completed") / col("n_retried"))
        .join(medians, group_cols, "left")
    )


def compute_audio_coverage(calls: DataFrame, audio_files: DataFrame) -> DataFrame:
    """List every possible audio key, whether its recording exists and how many calls need it."""
    is_defaulted = any_of(part != col(name) for name, part in audio_key_parts().items())
    usage_by_key = (
        calls.filter("actual_call")
        .groupBy(audio_key().alias("audio_key"))
        .agg(
            count("*").alias("n_calls"),
            count_distinct("pid").alias("n_patients"),
            count_if(is_defaulted).alias("n_defaulted"),
            F.max("date").alias("last_date"),
        )
    )
    all_keys = calls.sparkSession.tvf.explode(lit(list(AUDIO_KEYS))).toDF("audio_key")
    return (
        resolve_assets(all_keys, audio_files)
        .drop("played_key")
        .join(usage_by_key, "audio_key", "left")
        .fillna(0)
    )


def compute_shared_phone_reach(calls: DataFrame) -> DataFrame:
    """For each patient logged but not dialled, return that day's actual call to their phone and if it completed."""
    actual_calls = (
        calls.filter("actual_call")
        .groupBy(*CALL_KEY)
        .agg(
            count("*").alias("n_carriers"),
            F.min(struct("uuid", "call_type")).alias("carrier"),
            bool_or(is_completed()).alias("reached"),
        )
    )
    return lookup_join(
        calls.filter(~col("actual_call")), actual_calls, CALL_KEY
    ).select(
        "uuid",
        "pid",
        zeroifnull("n_carriers").alias("n_carriers"),
        col("carrier.uuid").alias("carrier_uuid"),
        (col("carrier.call_type") == col("call_type")).alias("same_message"),
        holds(col("reached")).alias("reached"),
    )


def audit_ledger_consistency(calls: DataFrame) -> DataFrame:
    """Find ledger rows that violate an invariant the jobs assume but the table does not enforce."""
    duplicate_patients = (
        calls.groupBy("date", "pid")
        .agg((count("*") > 1).alias("twice"))
        .filter("twice")
    )
    n_dialled = col("n_dialled")
    invalid_dial_counts = (
        calls.groupBy(*CALL_KEY)
        .agg(count_if("actual_call").alias("n_dialled"))
        .filter(n_dialled != 1)
    )
    expected_answer = col("morning_endtime").isNotNull() & answered(
        col("morning_endstatus")
    )
    rules = {
        "logged_twice": col("twice"),
        "dialled_twice": col("actual_call") & (n_dialled > 1),
        "never_dialled": n_dialled == 0,
        "answer_mismatch": col("morning_answer") != expected_answer,
        "needless_retry": (col("curr_call") == AFTERNOON)
        & (is_completed_in_slot(MORNING) | ~col("actual_call")),
        "unknown_slot": ~col("curr_call").isin(*SLOTS),
        "unknown_type": ~col("call_type").isin(*CALL_TYPES),
    }
    joined = lookup_join(
        lookup_join(calls, duplicate_patients, ["date", "pid"]),
        invalid_dial_counts,
        CALL_KEY,
    )
    return joined.select(
        "uuid", explode(true_condition_names(rules)).alias("rule"), "date"
    )


def compute_reminder_attendance(calls: DataFrame) -> DataFrame:
    """Compute the missed-visit rate after a reminder, by call type and reminder outcome.

    A missed visit appears in the ledger two days after its reminder. The ledger's last day may be incomplete,
    so reminders from the last three days are excluded.
    """
    cutoff_date = date_sub(calls.agg(F.max("date")).scalar(), 3)
    reminder_date = when(is_missed_visit(), date_sub("date", 2)).otherwise(col("date"))
    reminders = (
        calls.groupBy("pid", reminder_date.alias("date"))
        .agg(
            F.min(when(~is_missed_visit(), struct("uuid", "phone", "call_type"))).alias(
                "reminder"
            ),
            bool_or(is_missed_visit()).alias("missed"),
        )
        .filter(col("reminder").isNotNull() & (col("date") <= cutoff_date))
        .select("date", "reminder.phone", "reminder.call_type", "missed")
    )
    call_outcomes = (
        calls.filter(col("actual_call") & has_end_status())
        .groupBy(*CALL_KEY)
        .agg(
            when(bool_or(is_completed()), "completed")
            .otherwise("failed")
            .alias("contact")
        )
    )
    return (
        lookup_join(reminders, call_outcomes, CALL_KEY)
        .fillna("unknown", ["contact"])
        .groupBy("call_type", "contact")
        .agg(count("*").alias("n_reminders"), count_if("missed").alias("n_missed"))
        .withColumn("miss_rate", col("n_missed") / col("n_reminders"))
    )


def sample_calls_for_audit(
    calls: DataFrame, size: int = 20, seed: str = "audit"
) -> DataFrame:
    """Sample up to ``size`` completed calls per site and language, using a seeded hash for reproducibility.

    Spark applies the row number limit in each task before the shuffle, so no stratum is fully sorted.
    """
    strata_cols = ["site", "language"]
    candidates = calls.filter(col("actual_call") & is_completed())
    sample_hash = sha2(concat(lit(f"{seed}|"), "uuid"), 256)
    weights = candidates.groupBy(*strata_cols).agg(
        greatest(count("*") / size, lit(1.0)).alias("weight")
    )
    return (
        candidates.withColumn(
            "draw",
            row_number().over(Window.partitionBy(*strata_cols).orderBy(sample_hash)),
        )
        .filter(col("draw") <= size)
        .join(weights, strata_cols)
        .select("uuid", *strata_cols, "draw", "weight")
    )
