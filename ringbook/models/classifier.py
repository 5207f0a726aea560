"""Logistic regression classifier and evaluation metrics shared by the prediction models.

MLlib fits the weights on sparse vectors. They are stored in a human-readable table and applied with joins and
native column expressions, so that scoring stays within Spark's code generation.
"""

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel, ElementwiseProduct, VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_repeat,
    col,
    count,
    exp,
    floor,
    inline,
    isnotnull,
    lit,
    pmod,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import ArrayType, DoubleType, NumericType

from ringbook.operators.joins import lookup_join
from ringbook.schemas import STRING, columns
from ringbook.sources.store import Store
from ringbook.sources.table import Table
from ringbook.staging import checkpoint, stage

# Feature hashing bounds the model size regardless of cardinality. No category is dropped; the few that
# collide in a bucket share its weight.
_NUM_HASH_BUCKETS = 1 << 22

_INTERCEPT = "(intercept)"
_WEIGHTS_SCHEMA = columns(
    feature=STRING, category=STRING, weights=ArrayType(DoubleType())
)
_SCORE_BINS = 2000


class Term(NamedTuple):
    """A numeric feature, or one category of a categorical feature. Null and unseen values contribute zero."""

    feature: str
    category: str | None = None


@dataclass(frozen=True)
class Classifier:
    """L2-regularised logistic regression on the boolean column ``label``, with one weight per term and fold."""

    weights: dict[Term, list[float]]

    @classmethod
    def fit(
        cls, df: DataFrame, features: Sequence[str], penalty: float, folds: int = 1
    ) -> Self:
        """Fit on the labelled rows, using the optional ``count`` column as a frequency weight.

        ``penalty`` applies to standardised weights. Each weight also has a standard normal prior, which shrinks
        rare categories towards zero unless the data support them. With multiple ``folds``, one model is fitted per
        value of the ``fold`` column, with that fold held out.
        """
        spark = df.sparkSession
        df = (df if "count" in df.columns else df.withColumn("count", lit(1))).dropna(
            subset="label"
        )
        terms, vectors_df = _vectorise(df, features)
        fold_col = col("fold") if folds > 1 else lit(-1)
        # Add one all-zero example per class so the fit is defined even if one or both classes are missing.
        zero_vector = array_to_vector(array_repeat(lit(0.0), len(terms)))
        dummy_df = spark.range(0, 2, numPartitions=1).select(
            "id", lit(1), zero_vector, lit(-1)
        )
        train_df = vectors_df.select(
            col("label").cast("long"), "count", "values", fold_col.alias("fold")
        ).union(dummy_df)
        train_df = checkpoint(train_df)

        summary = Summarizer.metrics("variance").summary(col("values"), col("count"))
        variances, n_rows = train_df.agg(summary["variance"], F.sum("count")).first()
        scales = 1 / np.sqrt(variances.toArray() + 1 / (penalty * n_rows))
        train_df = ElementwiseProduct(
            scalingVec=scales, inputCol="values", outputCol="features"
        ).transform(train_df)

        @inheritable_thread_target(spark)
        def fit_fold(fold: int) -> list[float]:
            estimator = LogisticRegression(
                regParam=penalty, tol=1e-5, weightCol="count", standardization=False
            )
            model = estimator.fit(train_df.filter(col("fold") != fold))
            return [
                model.intercept,
                *(model.coefficients.toArray() * scales).tolist()[1:],
            ]

        with ThreadPoolExecutor(folds) as pool:
            weights_by_term = zip(*pool.map(fit_fold, range(folds)))
        return cls(dict(zip(terms, map(list, weights_by_term))))

    def score(
        self, df: DataFrame, output_col: str, fold: Column | int = 0
    ) -> DataFrame:
        """Add ``output_col`` with the positive-class probability predicted by the model for ``fold``."""
        weights_df = (
            self._lines(df.sparkSession)
            .dropna()
            .select(
                _feature_hash_index("feature", "category").alias("_slot"), "weights"
            )
        )
        weights_df = stage(
            weights_df.withColumnRenamed("weights", "_weights")
        ).join_side
        log_odds = lit(0.0)
        for term, weights in self.weights.items():
            if term.category is None:
                log_odds += lit(weights)[fold] * (
                    1 if term.feature == _INTERCEPT else zeroifnull(term.feature)
                )
        df = df.withColumn(output_col, log_odds)
        for feature in dict.fromkeys(
            term.feature for term in self.weights if term.category is not None
        ):
            df = lookup_join(
                df.withColumn("_slot", _feature_hash_index(lit(feature), feature)),
                weights_df,
                ["_slot"],
            )
            df = df.withColumn(
                output_col, col(output_col) + zeroifnull(col("_weights")[fold])
            ).drop("_slot", "_weights")
        return df.withColumn(output_col, 1 / (1 + exp(-col(output_col))))

    def save(self, store: Store, name: str) -> None:
        """Save the weights under ``name``, overwriting any existing ones."""
        _get_weights_table(store, name).overwrite(self._lines(store.spark).coalesce(1))

    @classmethod
    def load(cls, store: Store, name: str) -> Self:
        """Load the model saved under ``name``."""
        rows = (
            store.spark.read.schema(_WEIGHTS_SCHEMA)
            .parquet(_get_weights_table(store, name).path)
            .collect()
        )
        return cls({Term(row.feature, row.category): row.weights for row in rows})

    def _lines(self, spark: SparkSession) -> DataFrame:
        rows = [
            term._asdict() | {"weights": weights}
            for term, weights in self.weights.items()
        ]
        return spark.createDataFrame(pa.Table.from_pylist(rows), _WEIGHTS_SCHEMA)


def _get_weights_table(store: Store, name: str) -> Table:
    return Table(store.spark, store.path("models", name, "weights"), _WEIGHTS_SCHEMA)


def _feature_hash_index(feature: Column | str, category_col: str) -> Column:
    """Return the hash bucket for the value in ``category_col``, or null if the value is null."""
    digest = xxhash64(feature, col(category_col).cast("string"))
    return when(isnotnull(category_col), pmod(digest, lit(_NUM_HASH_BUCKETS)))


def _vectorise(df: DataFrame, features: Sequence[str]) -> tuple[list[Term], DataFrame]:
    """Return the observed terms and ``df`` with a sparse vector column ``values``. The intercept entry is always zero."""
    numeric_cols = [
        name for name in features if isinstance(df.schema[name].dataType, NumericType)
    ]
    hashed_terms = [
        struct(
            _feature_hash_index(lit(name), name).cast("string"),
            struct(lit(name), col(name).cast("string")),
        )
        for name in features
        if name not in numeric_cols
    ]
    hashed_terms = array(*hashed_terms).cast(
        "array<struct<slot: string, term: struct<feature: string, category: string>>>"
    )
    vocabulary = sorted(
        df.select(inline(hashed_terms))
        .dropna()
        .groupBy("slot")
        .agg(F.min("term"))
        .collect()
    )
    encoder = CountVectorizerModel.from_vocabulary(
        [_INTERCEPT, *(bucket for bucket, _ in vocabulary)], "slots", "categories"
    )
    df = df.withColumns(
        {"slots": array_compact(hashed_terms.slot)}
        | {name: zeroifnull(name) for name in numeric_cols}
    )
    vectors_df = VectorAssembler(
        inputCols=["categories", *numeric_cols], outputCol="values"
    ).transform(encoder.transform(df))
    return [
        Term(_INTERCEPT),
        *(Term(*term) for _, term in vocabulary),
        *map(Term, numeric_cols),
    ], vectors_df


def assign_fold(key_col: str, folds: int) -> Column:
    """Assign a fold by hashing the key, so that the assignment is deterministic across runs."""
    return pmod(xxhash64(key_col), lit(folds))


def evaluate_predictions(scored_df: DataFrame, probability_col: str) -> DataFrame:
    """Return one row of evaluation metrics for ``probability_col`` against ``label``.

    ROC AUC is approximated from a histogram with a fixed number of bins, which avoids a global sort of
    the scores.
    """
    label = col("label").cast("int")
    probability = col(probability_col)
    histogram_df = (
        scored_df.filter(label.isNotNull())
        .groupBy(floor(probability * _SCORE_BINS).alias("bin"))
        .agg(
            count("*").alias("n"),
            F.sum(label).alias("positives"),
            F.sum(1 - label).alias("negatives"),
            F.sum(probability).alias("expected"),
            F.sum((probability - label) ** 2).alias("squared_error"),
        )
        .withColumn(
            "outranked",
            F.sum("negatives").over(Window.orderBy("bin")) - col("negatives") / 2,
        )
    )
    n_pairs = F.sum("positives").cast("double") * F.sum("negatives")
    return histogram_df.agg(
        zeroifnull(F.sum("n")).alias("n_labelled"),
        try_divide(F.sum("positives"), F.sum("n")).alias("positive_share"),
        try_divide(F.sum("expected"), F.sum("n")).alias("mean_probability"),
        try_divide(F.sum("squared_error"), F.sum("n")).alias("mean_squared_error"),
        try_divide(F.sum(col("positives") * col("outranked")), n_pairs).alias(
            "roc_area"
        ),
    )
