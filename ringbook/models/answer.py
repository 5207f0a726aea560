"""Model that predicts whether a morning call will be completed."""

import logging
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, dayname, isnotnull, lit, substr, zeroifnull

from ringbook.functions.cases import phone_quality
from ringbook.models.classifier import Classifier, evaluate_predictions
from ringbook.operators.joins import lookup_join
from ringbook.programme import COMPLETED, COUNTRY_PREFIX
from ringbook.schemas import LONG, STRING, columns
from ringbook.sources.store import Store
from ringbook.sources.table import Table
from ringbook.staging import checkpoint

log = logging.getLogger(__name__)

_CATEGORICAL_FEATURES = (
    "site",
    "language",
    "phone_type",
    "call_type",
    "weekday",
    "phone_quality",
)
_FEATURES = (*_CATEGORICAL_FEATURES, "completed_share", "failed_share")

# Smoothing pseudo-count: a phone's call history gets half weight at this many calls.
_SHRINKAGE = 4


def train(store: Store, calls_df: DataFrame) -> None:
    """Train on the given call ledger rows, and save the model and each phone's call history."""
    labelled_df = _extract_call_features(calls_df).filter(isnotnull("label"))
    label = col("label").cast("long")
    history_table = _get_phone_history_table(store)
    history_table.overwrite(
        labelled_df.groupBy("phone").agg(
            F.count("*").alias("n_calls"), F.sum(label).alias("n_completed")
        )
    )

    # Exclude each call's own outcome from its phone's history to avoid target leakage.
    leave_one_out_df = lookup_join(
        labelled_df, history_table.read(), ["phone"]
    ).withColumns(
        {"n_calls": col("n_calls") - 1, "n_completed": col("n_completed") - label}
    )
    # All features have low cardinality, so the fit iterates over aggregated counts instead of individual calls.
    counts_df = (
        _with_history_rates(leave_one_out_df).groupBy("label", *_FEATURES).count()
    )
    Classifier.fit(checkpoint(counts_df), _FEATURES, penalty=0.02).save(store, "answer")


def score(store: Store, calls_df: DataFrame) -> DataFrame:
    """Predict each actual call's probability of morning completion using the saved model."""
    features_df = _with_history_rates(
        lookup_join(
            _extract_call_features(calls_df),
            _get_phone_history_table(store).read(),
            ["phone"],
        )
    )
    return (
        Classifier.load(store, "answer")
        .score(features_df, "probability")
        .select("uuid", "label", "probability")
    )


def backtest(store: Store, calls_df: DataFrame, split_date: date) -> DataFrame:
    """Train on calls before ``split_date`` and score the rest, saving evaluation metrics to ``answer_quality``."""
    train(store, calls_df.filter(col("date") < split_date))
    scored_df = store.save(
        "answer_scores", score(store, calls_df.filter(col("date") >= split_date))
    )
    log.info(
        "held-out days: %s",
        store.save(
            "answer_quality", evaluate_predictions(scored_df, "probability")
        ).first(),
    )
    return scored_df


def _get_phone_history_table(store: Store) -> Table:
    schema = columns(phone=STRING, n_calls=LONG, n_completed=LONG)
    return Table(store.spark, store.path("models", "answer", "phones"), schema)


def _extract_call_features(calls_df: DataFrame) -> DataFrame:
    return calls_df.filter("actual_call").select(
        "uuid",
        (col("morning_endstatus") == COMPLETED).alias("label"),
        "phone",
        "site",
        "language",
        "phone_type",
        "call_type",
        dayname("date").alias("weekday"),
        phone_quality(substr("phone", lit(len(COUNTRY_PREFIX) + 1))).alias(
            "phone_quality"
        ),
    )


def _with_history_rates(df: DataFrame) -> DataFrame:
    """Add smoothed completion and failure rates. Both are zero for a phone with no call history."""
    n_calls = zeroifnull("n_calls")
    n_completed = zeroifnull("n_completed")
    numerators = {"completed_share": n_completed, "failed_share": n_calls - n_completed}
    return df.withColumns(
        {name: count / (n_calls + _SHRINKAGE) for name, count in numerators.items()}
    )
