"""Turns raw documents into token ids: language filter, near-duplicate removal, decontamination, redaction, encoding.

Each stage takes the session, the previous stage's output, and the input table directory. All but the last preserve
the input schema. Stages accept duplicate ids and null values, pass extra columns through regardless of their names,
never truncate long texts, and return an empty DataFrame for empty input.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from ringbook.llm import bpe, decontamination, jaccard, language, pii
from ringbook.llm.corpus import checkpoint_to_parquet
from ringbook.llm.queries import WORD_TOKENIZER, read_table
from ringbook.llm.shingles import SimilarityConfig

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents where no language covers at least half of the words, or whose text is null or has no letters.

    The model is fitted on the input's non-null ``lang`` labels. With fewer than two distinct languages, every text
    containing a letter is kept. Duplicate rows get the same result.
    """
    return language.filter_by_language_score(
        docs, language.fit_language_model(docs), least_score=0.5
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each cluster linked by 80% Jaccard similarity of five-word shingles.

    Exact duplicate rows are removed too. Null ids sort last. Texts that are null or contain no words are all kept.
    """
    return jaccard.drop_near_duplicates(docs, SimilarityConfig(words=5, percent=80))


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows that contain an item from the ``benchmark`` table. Null and empty texts are kept."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars``. No rows are dropped, and null texts stay null."""
    return pii.redact_personal_data(docs, pii.fit_span_model(docs)).withColumn(
        "n_chars", length("text").cast("long")
    )


def encode_and_decode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id``, token ``ids``, ``decoded`` text and ``n_tokens`` for each row. A null text has no tokens."""
    return bpe.encode(docs, bpe.tokenizer_path(WORD_TOKENIZER), round_trip=True)


STAGES: list[tuple[str, Stage]] = [
    ("language_id", keep_identified_languages),
    ("ngram_jaccard_join", drop_near_duplicates),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("pii", redact_personal_data),
    ("bpe_encoding_and_decoding", encode_and_decode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, checkpointing each result to Parquet in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage_fn in STAGES:
        docs = checkpoint_to_parquet(stage_fn(spark, docs, sf_dir), name)
    return docs
