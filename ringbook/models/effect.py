"""Treatment effect estimates: covariate-adjusted odds ratios and a bootstrap interval clustered by phone."""

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    lit,
    percentile,
    stddev,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from ringbook.functions.cases import to_national_number
from ringbook.functions.logic import holds
from ringbook.programme import SITES
from ringbook.reports.trial import ARMS, is_in_arm
from ringbook.staging import checkpoint

_COUNT_COLUMNS = [f"{metric}_{arm}" for metric in ("n", "lost") for arm in ARMS]


def estimate_adjusted_effect(cases_df: DataFrame) -> DataFrame:
    """Estimate dropout odds ratios by logistic regression on arm, phone ownership, language and site.

    Every term is an indicator, so the patient and dropout counts per combination are sufficient statistics.
    A single aggregation yields these in at most 40 rows, from which the driver computes the exact optimum.
    """
    site = col("site")
    terms = {
        "intercept": lit(True),
        "call_arm": is_in_arm("calls"),
        "own_phone": col("phoneowner") == "own",
        "fulfulde": col("langpref") == "fulfulde",
        **{f"site_{name}": site == name for name in SITES[1:]},
        "site_other": ~holds(site.isin(*SITES)),
    }
    counts_df = cases_df.groupBy(
        *(holds(term).alias(name) for name, term in terms.items())
    ).agg(count("*"), count_if("dropout"))
    table = np.array(counts_df.collect(), dtype=float).reshape(-1, len(terms) + 2)
    design_matrix = table[:, :-2]
    n_patients = table[:, -2]
    n_dropouts = table[:, -1]

    odds_ratios = std_errors = [None] * len(terms)
    if fit := _fit_logistic_regression(design_matrix, n_patients, n_dropouts):
        odds_ratios, std_errors = np.exp(fit[0]), fit[1]
    result = {
        "term": list(terms),
        "odds_ratio": pa.array(odds_ratios, pa.float64()),
        "std_error": pa.array(std_errors, pa.float64()),
        "n_patients": [int(n_patients.sum())] * len(terms),
    }
    return cases_df.sparkSession.createDataFrame(pa.table(result))


def _fit_logistic_regression(
    design_matrix: np.ndarray, trials: np.ndarray, successes: np.ndarray
) -> tuple[np.ndarray, np.ndarray] | None:
    """Return coefficients and standard errors by Newton's method, or None if there is no unique finite optimum.

    Collinear terms make the information matrix singular on the first iteration. Under separation, the
    coefficients diverge until it becomes singular.
    """

    def loss(coefficients: np.ndarray) -> float:
        log_odds = design_matrix @ coefficients
        return trials @ np.logaddexp(0, log_odds) - successes @ log_odds

    coefficients = np.zeros(design_matrix.shape[1])
    for _ in range(100):
        probabilities = np.exp(-np.logaddexp(0, -design_matrix @ coefficients))
        information = (
            design_matrix.T
            * (trials * probabilities * (1 - probabilities))
            @ design_matrix
        )
        if np.linalg.matrix_rank(
            information, hermitian=True, tol=1e-13 * information.max()
        ) < len(coefficients):
            return None
        step = np.linalg.solve(
            information, design_matrix.T @ (successes - trials * probabilities)
        )
        if np.abs(step).max() < 1e-9:
            return coefficients + step, np.sqrt(np.diag(np.linalg.inv(information)))
        while loss(coefficients + step) > loss(coefficients) * (1 + 1e-9):
            step /= 2
        coefficients += step
    return None


def estimate_bootstrap_effect(
    cases_df: DataFrame, n_resamples: int = 1000, seed: int = 0
) -> DataFrame:
    """Estimate the difference in dropout rate between arms, with a 95% bootstrap interval clustered by phone.

    Uses the Poisson bootstrap, in which each cluster is drawn Poisson(1) times. Clusters with the same count
    pattern are interchangeable, and m of them are drawn Poisson(m) times in total, so the cost of resampling
    scales with the number of distinct patterns rather than the number of patients.
    """
    phone_number = to_national_number(col("phone"))
    clusters_df = cases_df.groupBy(
        phone_number, when(phone_number.isNull(), col("pid"))
    ).agg(
        *(count_if(is_in_arm(arm)).alias(f"n_{arm}") for arm in ARMS),
        *(
            count_if(is_in_arm(arm) & col("dropout")).alias(f"lost_{arm}")
            for arm in ARMS
        ),
    )
    patterns_df = checkpoint(
        clusters_df.groupBy(*_COUNT_COLUMNS).agg(count("*").alias("n_clusters"))
    )

    def resample_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals = np.zeros((n_resamples, len(_COUNT_COLUMNS)), dtype=np.int64)
        for batch in batches:
            for counts, n_clusters in zip(
                batch[_COUNT_COLUMNS].to_numpy(), batch["n_clusters"]
            ):
                # Seed by count pattern so the draws do not depend on partitioning or task retries.
                draws = np.random.default_rng([seed, *counts]).poisson(
                    n_clusters, n_resamples
                )
                totals += np.outer(draws, counts)
        yield pd.DataFrame(totals, columns=_COUNT_COLUMNS).reset_index(names="resample")

    def risk_difference(totals: dict[str, Column]) -> Column:
        calls_rate, control_rate = (
            try_divide(totals[f"lost_{arm}"], totals[f"n_{arm}"]) for arm in ARMS
        )
        return (calls_rate - control_rate).alias("difference")

    interval_stats = struct(
        stddev("difference").alias("std_error"),
        percentile("difference", 0.025).alias("ci_low"),
        percentile("difference", 0.975).alias("ci_high"),
    )
    interval_df = (
        patterns_df.mapInPandas(
            resample_partition,
            ", ".join(f"{name} long" for name in ["resample", *_COUNT_COLUMNS]),
        )
        .groupBy("resample")
        .agg(risk_difference({name: F.sum(name) for name in _COUNT_COLUMNS}))
        .agg(interval_stats)
    )
    observed_totals = {
        name: zeroifnull(F.sum(col(name) * col("n_clusters")))
        for name in _COUNT_COLUMNS
    }
    estimate_df = patterns_df.agg(
        (observed_totals["n_calls"] + observed_totals["n_control"]).alias("n_patients"),
        zeroifnull(F.sum("n_clusters")).alias("n_clusters"),
        risk_difference(observed_totals),
    )
    return estimate_df.withColumn("interval", interval_df.scalar()).select(
        *estimate_df.columns, "interval.*"
    )
