"""Per-phone models: behavioural segmentation and best call slot."""

from itertools import count

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count_if,
    lit,
    try_divide,
    when,
    zeroifnull,
)

from ringbook.functions.ledger import is_completed_in_slot, is_missed_visit
from ringbook.programme import AFTERNOON, MORNING, SLOTS
from ringbook.staging import checkpoint, stage


def cluster_phones(calls: DataFrame, k: int = 4, seed: int = 0) -> DataFrame:
    """Cluster phones into ``k`` segments by when they answer and how often their patients miss visits."""
    indicators = {
        "morning_share": is_completed_in_slot(MORNING),
        "afternoon_share": is_completed_in_slot(AFTERNOON),
        "drop_share": is_missed_visit(),
    }
    attempts = calls.filter(col("actual_call") & col("morning_endstatus").isNotNull())
    phones = checkpoint(
        attempts.groupBy("phone").agg(
            *(avg(flag.cast("int")).alias(name) for name, flag in indicators.items())
        )
    )

    # Each share is based on few calls, so most feature vectors are duplicates. Fit on distinct ones, weighted by count.
    features = array_to_vector(array(*indicators))
    points = stage(phones.groupBy(*indicators).count())
    if points.count < 2:
        return phones.withColumn("segment", lit(0))

    # Initialisation can leave a cluster empty, especially with few points. Retry with new seeds until none is empty.
    weighted_points = points.rows.withColumn("features", features)
    for attempt in count():
        init_mode = "random" if attempt else "k-means||"
        kmeans = KMeans(
            k=k,
            initMode=init_mode,
            seed=seed + attempt,
            weightCol="count",
            predictionCol="segment",
        )
        model = kmeans.fit(weighted_points)
        if sum(size > 0 for size in model.summary.clusterSizes) == min(k, points.count):
            break
    return model.transform(phones.withColumn("features", features)).drop("features")


def predict_best_slot(calls: DataFrame, prior_calls: float = 4.0) -> DataFrame:
    """Estimate each attempted phone's completion probability per slot and choose the slot to call first.

    Phones have few attempts, so each rate is smoothed towards the mean across phones, with a prior worth
    ``prior_calls`` attempts. Afternoon calls only follow a failed morning call, which biases their rate
    downwards. The afternoon is chosen only if its estimate is strictly higher; ties go to the morning.
    """
    slot_counts = (
        aggregate
        for slot in SLOTS
        for aggregate in (
            F.count(f"{slot}_endstatus").alias(f"{slot}_tried"),
            count_if(is_completed_in_slot(slot)).alias(f"{slot}_completed"),
        )
    )
    phones = calls.filter("actual_call").groupBy("phone").agg(*slot_counts)
    phones = phones.filter(col("morning_tried") + col("afternoon_tried") > 0)
    for slot in SLOTS:
        attempted = col(f"{slot}_tried")
        completed = col(f"{slot}_completed")
        # Weight phones equally so that a high-volume number, such as a clinic desk line, cannot dominate the prior.
        prior_rate = phones.agg(
            zeroifnull(avg(try_divide(completed, attempted)))
        ).scalar()
        phones = phones.withColumn(
            f"{slot}_chance",
            (completed + prior_calls * prior_rate) / (attempted + prior_calls),
        )
    is_afternoon_better = col("afternoon_chance") > col("morning_chance")
    return phones.withColumn(
        "first_slot", when(is_afternoon_better, AFTERNOON).otherwise(MORNING)
    )
