"""Call volume forecasting per site."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    date_add,
    datediff,
    explode,
    greatest,
    isnotnull,
    least,
    lit,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from ringbook.staging import checkpoint

# The damping factor (the fraction of last week's growth expected to continue) is grid-searched in steps of 0.1 over
# this many past weeks. The default applies when none of those weeks has a defined growth rate.
BACKTEST_WEEKS, DEFAULT_DAMPING = 4, 0.7

# Shrinkage prior: at this many calls per week, site and programme-wide growth rates are weighted equally.
PRIOR_CALL_COUNT = 2000

# Cap on week-over-week growth. Larger changes indicate the start of the ledger or a gap in it, not a trend.
MAX_GROWTH = 0.25


def forecast_weekly_calls(calls_df: DataFrame, start_date: date) -> DataFrame:
    """Forecast daily calls per site for seven days from ``start_date``, alongside actual and prior-week counts.

    Patients stay on the call list for weeks and keep their weekday, so this is a seasonal naive forecast with a
    damped trend. The damping factor is the smallest of the per-week optima in the backtest, so growth is only
    extrapolated as far as it held in every week. Data from ``start_date`` onwards does not affect the forecast.
    """
    day_offset = datediff("date", lit(start_date))

    def lagged_call_count(lag_weeks: int) -> Column:
        is_target_day = day_offset == col("day") - 7 * (col("weeks_ago") + lag_weeks)
        return F.sum(when(is_target_day, col("count")).otherwise(0))

    # Densify to all seven days of each week per site, including days with no calls.
    daily_df = (
        calls_df.filter(
            col("actual_call") & (col("date") < start_date + timedelta(weeks=1))
        )
        .groupBy("site", "date")
        .count()
        .withColumn("day", explode(lit(list(range(7)))))
        .withColumn("weeks_ago", explode(lit(list(range(BACKTEST_WEEKS + 1)))))
        .groupBy("site", "weeks_ago", "day")
        .agg(
            F.min("date").alias("since"),
            lagged_call_count(0).alias("n_actual"),
            lagged_call_count(1).alias("n_week_before"),
            lagged_call_count(2).alias("n_earlier"),
        )
        .filter(col("since") < start_date)
    )

    delta = F.sum(col("n_week_before") - col("n_earlier"))
    baseline = F.sum("n_earlier")
    overall_growth_df = daily_df.groupBy("weeks_ago").agg(
        try_divide(delta, baseline).alias("overall")
    )
    site_window = Window.partitionBy("site", "weeks_ago")
    growth = (delta.over(site_window) + PRIOR_CALL_COUNT * zeroifnull("overall")) / (
        baseline.over(site_window) + PRIOR_CALL_COUNT
    )
    clipped_growth = least(greatest(growth, lit(-MAX_GROWTH)), lit(MAX_GROWTH))
    daily_df = checkpoint(
        daily_df.join(broadcast(overall_growth_df), "weeks_ago").withColumn(
            "growth", clipped_growth
        )
    )
    return daily_df.filter(col("weeks_ago") == 0).select(
        "site",
        date_add(lit(start_date), "day").alias("date"),
        "n_actual",
        "n_week_before",
        _damped_forecast(_select_damping_by_backtest(daily_df)).alias("forecast"),
    )


def _damped_forecast(damping: Column) -> Column:
    return col("n_week_before") * (1 + damping * col("growth"))


def _select_damping_by_backtest(daily_df: DataFrame) -> Column:
    backtest_df = daily_df.filter((col("weeks_ago") > 0) & isnotnull("overall"))
    grid_df = backtest_df.withColumn(
        "damping", explode(lit([tenths / 10 for tenths in range(11)]))
    )
    total_abs_error = F.round(
        F.sum(F.abs(_damped_forecast(col("damping")) - col("n_actual"))), 6
    )
    errors_df = grid_df.groupBy("weeks_ago", "damping").agg(
        total_abs_error.alias("error")
    )
    best_per_week_df = errors_df.groupBy("weeks_ago").agg(
        F.min(struct("error", "damping")).alias("best")
    )
    return best_per_week_df.agg(
        coalesce(F.min("best.damping"), lit(DEFAULT_DAMPING))
    ).scalar()
