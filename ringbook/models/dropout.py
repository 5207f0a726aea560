"""Dropout risk and call uplift models based on features available at admission.

Both models are cross-fitted: each patient is scored by a model that was not trained on that patient.
"""

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, bool_or, col, count, lit, lower, trim, when

from ringbook.functions.cases import dropout_label, site_prefix
from ringbook.functions.text import parse_number
from ringbook.functions.typed import cast_to_dtype
from ringbook.models.classifier import Classifier, assign_fold, evaluate_predictions
from ringbook.operators.cohorts import get_trial_arms
from ringbook.operators.dictionary import with_parsed_answers
from ringbook.reports.trial import ARMS, is_in_arm
from ringbook.sources.store import Store
from ringbook.staging import checkpoint

log = logging.getLogger(__name__)

NUM_FOLDS = 4

# (minimum valid, typical, maximum valid) value of each numeric answer. Features are centred on the typical value,
# so a missing or out-of-range answer, which contributes zero, is effectively imputed as typical.
_NUMERIC_FEATURES = {
    "travel_min": (0, 45, 600),
    "age_months": (0, 20, 120),
    "weight_kg": (1, 6.5, 40),
}

_BASE_FEATURES = (
    "site",
    "langpref",
    "phoneowner",
    "b_phoneconsent",
    "sex",
    "oedema",
    *_NUMERIC_FEATURES,
)

# Covariates that may modify the effect of calls. Each interaction adds noise, so keep the list short.
_EFFECT_MODIFIERS = ("site", "langpref", "phoneowner", "b_phoneconsent", "travel_min")
_INTERACTIONS = {f"called_{name}": name for name in _EFFECT_MODIFIERS}


def build_admission_features(
    patients_df: DataFrame, enrollments_df: DataFrame, assignments_df: DataFrame
) -> DataFrame:
    """Build one row per patient with ``label``, ``fold``, ``arm`` and features. Multiple forms are averaged."""
    answers = col("answers")
    # Parse in a separate projection so each answer is parsed once, however often the aggregates reference it.
    parsed_df = with_parsed_answers(enrollments_df.dropna(subset="pid")).select(
        "pid",
        *(
            parse_number(answers[name], "double").alias(name)
            for name in _NUMERIC_FEATURES
        ),
        lower(trim(answers["sex"])).alias("sex"),
        cast_to_dtype(answers["oedema"], "boolean").alias("oedema"),
    )

    def centred_mean(name: str, low: float, typical: float, high: float) -> Column:
        return avg(when(col(name).between(low, high), col(name) - typical)).alias(name)

    form_features_df = parsed_df.groupBy("pid").agg(
        *(centred_mean(name, *bounds) for name, bounds in _NUMERIC_FEATURES.items()),
        avg(when(col("sex") == "f", 1).when(col("sex") == "m", -1)).alias("sex"),
        bool_or("oedema").alias("oedema"),
    )
    return (
        patients_df.join(form_features_df, "pid", "left")
        .join(get_trial_arms(assignments_df), "pid", "left")
        .withColumn("site", site_prefix(col("site")))
        .select(
            "pid",
            dropout_label().alias("label"),
            assign_fold("pid", NUM_FOLDS).alias("fold"),
            "arm",
            *_BASE_FEATURES,
        )
    )


def predict_dropout_risk(store: Store, features_df: DataFrame) -> DataFrame:
    """Predict each patient's dropout probability. Saves the models and writes their metrics to ``dropout_quality``."""
    features_df = checkpoint(features_df)
    model = Classifier.fit(
        features_df, ["arm", *_BASE_FEATURES], penalty=0.01, folds=NUM_FOLDS
    )
    model.save(store, "dropout")
    scored_df = store.save(
        "dropout_risk",
        model.score(features_df, "risk", col("fold")).select("pid", "label", "risk"),
    )
    log.info(
        "held-out patients: %s",
        store.save("dropout_quality", evaluate_predictions(scored_df, "risk")).first(),
    )
    return scored_df


def estimate_call_uplift(
    store: Store, features_df: DataFrame, n_tiers: int = 5
) -> DataFrame:
    """Predict each patient's dropout risk with and without calls; ``uplift`` is the absolute risk reduction.

    The arms were randomised, so a dropout model with arm-by-covariate interactions estimates the treatment
    effect of calling. ``priority`` buckets patients into ``n_tiers`` quantiles of about equal size, with 1 for
    the highest uplift. The ``uplift_check`` table compares predicted and observed uplift per tier.
    """
    features_df = checkpoint(features_df)
    randomised_df = _with_interactions(features_df.dropna(subset="arm"))
    model = Classifier.fit(
        randomised_df,
        ["arm", *_BASE_FEATURES, *_INTERACTIONS],
        penalty=0.02,
        folds=NUM_FOLDS,
    )
    model.save(store, "uplift")

    scored_df = features_df.withColumnRenamed("arm", "true_arm")
    for arm in ARMS:
        scored_df = model.score(
            _with_interactions(scored_df.withColumn("arm", lit(arm))),
            f"risk_{arm}",
            col("fold"),
        )
    scored_df = scored_df.select(
        "pid", col("true_arm").alias("arm"), "label", "risk_calls", "risk_control"
    )
    scored_df = checkpoint(
        scored_df.withColumn("uplift", col("risk_control") - col("risk_calls"))
    )

    cutoffs = scored_df.approxQuantile(
        "uplift", [tier / n_tiers for tier in range(1, n_tiers)], 0.001
    )
    ranked_df = scored_df.withColumn(
        "priority",
        sum(((col("uplift") < cutoff).cast("int") for cutoff in cutoffs), lit(1)),
    )
    dropout_rates = {
        arm: avg(when(is_in_arm(arm), col("label").cast("int"))) for arm in ARMS
    }
    calibration_df = ranked_df.groupBy("priority").agg(
        count("*").alias("n_patients"),
        avg("uplift").alias("predicted_uplift"),
        (dropout_rates["control"] - dropout_rates["calls"]).alias("observed_uplift"),
    )
    store.save("uplift_check", calibration_df)
    return ranked_df


def _with_interactions(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            name: when(is_in_arm("calls"), col(feature))
            for name, feature in _INTERACTIONS.items()
        }
    )
