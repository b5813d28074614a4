"""Pipeline from raw documents to training token ids: filter, deduplicate, mix and encode.

Each stage takes a SparkSession, the previous stage's output and the input table directory.
Every stage except the last preserves its input columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from searchtrail.llm import line_dedup, minhash, mixing, quality, queries
from searchtrail.storage.scratch import Workspace, materialize


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier, including null and blank texts."""
    return quality.drop_low_quality(docs, queries.training_labels(spark, sf_dir))


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop lines within one word edit of an earlier line, and any documents left empty.

    `n_chars` is recomputed from the remaining text. Null and blank texts pass through.
    """
    deduplicated = line_dedup.dedup_lines(docs, max_edits=1, keep_emptied=False)
    return deduplicated.withColumn("n_chars", length("text").cast("long"))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first row of each near-duplicate group (5-word shingles, similarity >= 0.8).

    Null and blank texts and rows without an id are not grouped and pass through.
    """
    return minhash.drop_near_duplicates(
        docs, minhash.MinHashConfig(shingle_words=5, threshold=0.8)
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to the source mixture, using each row at most twice. Null counts as a source."""
    return mixing.mix_documents(docs, queries.default_mixture_config(docs))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return token ids with digests of the ids and the decoded text. Null texts have no ids."""
    return queries.encode_with_digests(docs)


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("line_dedup", remove_repeated_lines),
    ("minhash_near_dedup", remove_near_duplicates),
    ("source_mix", mix_sources),
    ("bpe_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`. Empty input yields no rows.

    Each stage is checkpointed as Parquet in the shared directory, so losing an executor costs at
    most one stage's work. A checkpoint is deleted once the next one is complete.
    """
    docs = queries.read_table(spark, sf_dir, "documents")
    *upstream_stages, (final_name, final_stage) = STAGES
    with Workspace() as workspace:
        for _, stage in upstream_stages:
            docs = workspace.store(stage(spark, docs, sf_dir), "documents")
        return materialize(final_stage(spark, docs, sf_dir), final_name)
