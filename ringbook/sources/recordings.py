"""Scan the folder of recorded messages and build the recordings catalogue."""

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from ringbook import schemas
from ringbook.functions.messages import AUDIO_KEYS, audio_key_from_filename
from ringbook.sources.folders import get_file_sizes
from ringbook.sources.store import Store


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return the name and size of every file in a folder, without reading file contents.

    Spark's ``binaryFile`` source performs the same listing but drops empty files and names that start with
    an underscore. Empty recordings are still played, so they must be included.
    """
    sizes = get_file_sizes(spark, folder)
    arrays = [pa.array(sizes.keys(), pa.string()), pa.array(sizes.values(), pa.int64())]
    return spark.createDataFrame(
        pa.table(arrays, schemas.AUDIO_FILES.names), schemas.AUDIO_FILES
    )


def build_catalogue(audio_files: DataFrame) -> DataFrame:
    """Filter a file listing to recordings, flagging those that a call can request as ``playable``."""
    audio_key = audio_key_from_filename(col("file_name"))
    return audio_files.filter(audio_key.isNotNull()).select(
        audio_key.alias("audio_key"),
        "size_bytes",
        audio_key.isin(*AUDIO_KEYS).alias("playable"),
    )


def store_catalogue(store: Store, folder: str) -> DataFrame:
    """Scan a folder, save its catalogue as the ``recordings`` table and return that table."""
    return store.save("recordings", build_catalogue(list_files(store.spark, folder)))
