"""Queries that run the corpus operators with default settings, given a session and data directory.

The directory contains `documents` (doc_id, text, lang, source, n_chars), `labels` (doc_id, quality)
and `embeddings` (vec_id, embedding), each stored as `<table>.parquet`.
"""

from __future__ import annotations

import os
from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    col,
    concat_ws,
    crc32,
    flatten,
    length,
    sha2,
    size,
    sort_array,
    transform,
)

from searchtrail.llm import (
    bpe,
    language,
    licenses,
    minhash,
    mixing,
    personal_data,
    quality,
    top_k,
    vector_dedup,
)
from searchtrail.llm.line_dedup import dedup_lines

TOKENIZER = "word_bpe_49k.json"


def minhash_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using 3-word shingles and a minimum similarity of 0.85."""
    config = minhash.MinHashConfig(shingle_words=3, threshold=0.85)
    return minhash.find_near_duplicates(
        read_table(spark, data_dir, "documents"), config
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's licence labels, permissiveness score and base notice positions."""

    def format_labels(findings: Column) -> Column:
        return array_join(sort_array(array_distinct(flatten(findings["labels"]))), ",")

    base_findings = F.filter(
        "findings", lambda finding: finding["statement"].isin(*licenses.BASE_NOTICES)
    )
    return licenses.scan_licenses(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        size(base_findings).cast("long").alias("n_base"),
        array_min(base_findings["word"]).alias("first_word"),
        array_max(base_findings["word"]).alias("last_word"),
        format_labels(base_findings).alias("base_labels"),
        format_labels(col("findings")).alias("labels"),
        "score",
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    return encode_with_digests(read_table(spark, data_dir, "documents")).drop("ids")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes under `default_mixture_config`."""
    docs = read_table(spark, data_dir, "documents")
    sampled_words = (col("size") * col("copies")).alias("taken")
    mixture = mixing.compute_mixture(docs, default_mixture_config(docs))
    return mixture.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def personal_data_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's personal data spans, plus counts and a digest of its seed spans."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        span_strings = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(span_strings, ",")

    seed_kinds = personal_data.SEED_PATTERNS
    return personal_data.find_personal_data(
        read_table(spark, data_dir, "documents")
    ).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in seed_kinds
        ),
        sha2(format_spans(filter_spans(*seed_kinds)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines within a word-level edit distance of 1 from an earlier line."""
    deduplicated = dedup_lines(read_table(spark, data_dir, "documents"))
    return deduplicated.withColumn("n_chars", length("text").cast("long"))


def embedding_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's near-duplicate links and group at a cosine similarity of at least 0.95."""
    return vector_dedup.find_near_duplicate_vectors(
        read_table(spark, data_dir, "embeddings"), 0.95
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language and language spans, training on four of five folds."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = _is_in_fold(0, of=5)
    predictions = language.identify_languages(
        docs, language.train_language_model(docs.filter(~is_held_out))
    )
    span_strings = transform(
        "spans", lambda span: concat_ws(":", span.lang, span.start, span.end)
    )
    formatted_spans = array_join(span_strings, ",").alias("spans")
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score", formatted_spans
    )


def exact_top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 5 matches by integer inner product for vectors with an id divisible by 50."""
    vectors = top_k.quantize_vectors(
        read_table(spark, data_dir, "embeddings"), scale=256
    )
    return top_k.find_top_k_matches(
        vectors.filter(col("vec_id") % 50 == 0), vectors, k=5
    )


def quality_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a model trained on `training_labels`."""
    docs = read_table(spark, data_dir, "documents")
    scored = quality.score_quality(docs, training_labels(spark, data_dir))
    return scored.select(
        "doc_id", _is_in_fold(2, of=4).alias("held_out"), "score", "predicted"
    )


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from `data_dir`."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the labels of the training split, holding out one of four folds."""
    return read_table(spark, data_dir, "labels").filter(~_is_in_fold(2, of=4))


def default_mixture_config(docs: DataFrame) -> mixing.MixtureConfig:
    """Build a config with cyclic source weights 3, 1, 2, a 150% word budget and a two-copy cap."""
    return mixing.MixtureConfig(
        mixing.cyclic_weights(docs, (3, 1, 2)), total=1.5, max_copies=2
    )


def encode_with_digests(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return token `ids`, their count and digests. `tokenizer_dir` defaults to `$TOKENIZER_DIR`."""
    tokenizer_file = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER
    )
    return bpe.encode_documents(docs, tokenizer_file).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2(bpe.decode_token_ids("ids", tokenizer_file), 256).alias("decoded_sha256"),
        "ids",
    )


def get_reference_sql(name: str) -> str:
    """Load the brute-force DuckDB SQL for a pair query. It expects views named after the tables."""
    return (resources.files(__package__) / "sql" / f"{name}.sql").read_text(
        encoding="utf-8"
    )


def _is_in_fold(fold: int, of: int) -> Column:
    return crc32(col("doc_id").cast("string")) % of == fold
