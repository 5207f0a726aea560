"""Named queries that run the corpus operators on a directory of tables with their production parameters."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    crc32,
    greatest,
    length,
    lit,
    sha2,
    size,
    zeroifnull,
)

from ringbook.llm import bpe, language, packing, pii, resharding, secret_scan
from ringbook.llm.decontamination import find_contamination
from ringbook.llm.jaccard import find_near_duplicate_groups
from ringbook.llm.neighbours import find_near_duplicate_vectors
from ringbook.llm.repeats import remove_duplicate_substrings
from ringbook.llm.shingles import SimilarityConfig
from ringbook.llm.spans import format_spans
from ringbook.session import new_scratch_path

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"
N_SHARDS = 24


def table_path(data_dir: str, name: str) -> str:
    """Return the Parquet path of a table in ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read all columns of a table in ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))


def _build_span_report(
    annotated_df: DataFrame, spans: Column, base_kinds: list[str]
) -> DataFrame:
    """Return per-kind counts and a checksum of the spans in ``base_kinds``, plus all spans formatted as a string."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter(spans, lambda span: span.kind.isin(*kinds))

    return annotated_df.select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_spans(spans).alias("spans"),
    )


def secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Detect credentials in each document."""
    annotated_df = secret_scan.find_secrets(
        read_table(spark, sf_dir, "documents").select("doc_id", "text")
    )
    return _build_span_report(
        annotated_df, col("secrets"), [rule.kind for rule in secret_scan.GENERIC_RULES]
    )


def languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language. The quarter of documents flagged ``held_out`` is excluded from training."""
    fold = crc32(col("doc_id").cast("string")) % 4
    docs = read_table(spark, sf_dir, "documents").select(
        "doc_id", "text", "lang", fold.eqNullSafe(2).alias("held_out")
    )
    model = language.fit_language_model(docs.filter(~col("held_out")))
    n_switches = (
        greatest(size("lang_spans") - 1, lit(0)).cast("long").alias("n_switches")
    )
    return language.identify_languages(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score", n_switches
    )


def token_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's token count, with checksums of its token ids and of the decoded text."""
    encoded = bpe.encode(
        read_table(spark, sf_dir, "documents"),
        bpe.tokenizer_path(WORD_TOKENIZER),
        round_trip=True,
    )
    return encoded.select(
        "doc_id",
        "n_tokens",
        sha2("ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Detect PII in each document. The counts and the checksum cover only exact pattern matches."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    annotated_df = pii.find_personal_data(docs, pii.fit_span_model(docs))
    return _build_span_report(
        annotated_df, col("personal_data"), list(pii.PATTERN_KINDS)
    )


def vector_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each embedding's near-duplicate links at a cosine similarity threshold of 0.95, and its resulting group."""
    return find_near_duplicate_vectors(
        read_table(spark, sf_dir, "embeddings"), threshold=0.95
    )


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack all documents into training sequences of 2,048 byte-level tokens, write them and read them back."""
    seq_format = packing.SequenceFormat.of(
        bpe.tokenizer_path(BYTE_TOKENIZER), length=2048
    )
    return packing.write_sequences(
        read_table(spark, sf_dir, "documents"),
        seq_format,
        new_scratch_path(spark, "sequences"),
    )


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove 100-byte substrings that occur earlier in the corpus and summarize the result for each document."""
    return remove_duplicate_substrings(
        read_table(spark, sf_dir, "documents"), length=100
    ).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def text_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group near-duplicate documents whose four-word shingles have a Jaccard similarity of at least 85%."""
    return find_near_duplicate_groups(
        read_table(spark, sf_dir, "documents"), SimilarityConfig(words=4, percent=85)
    )


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Check whether each document contains a benchmark item, verbatim or with different numbers, names and units."""
    return find_contamination(
        read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark")
    )


def even_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rebalance the table into 24 shards of roughly equal byte size and return each document's shard and slot."""
    old_layout = resharding.Layout.of_table(spark, table_path(sf_dir, "documents"))
    new_layout = resharding.reshard(
        old_layout, [1] * N_SHARDS, new_scratch_path(spark, "shards")
    )
    return new_layout.read().select(
        "doc_id",
        resharding.row_size().alias("size"),
        zeroifnull(crc32("text")).alias("text_crc32"),
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )
