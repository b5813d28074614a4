"""Near-duplicate document detection using MinHash LSH with tensored banding.

Standard banding computes separate minhashes for every hash table. Here each document gets two small
collections of *half keys*, and every left/right combination is the key for one table. This builds
m x m tables from 2m half keys, so hashing cost grows with the square root of the number of tables.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    arrow_udf,
    bool_and,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    length,
    octet_length,
    posexplode,
    size,
    struct,
    when,
    xxhash64,
)

from searchtrail.llm.batches import (
    hash_shingles,
    hash_words,
    apply_text_udf,
    iter_text_slices,
)
from searchtrail.llm.components import find_connected_components, with_component
from searchtrail.llm.joins import semi_join_by_hash
from searchtrail.llm.tiles import BLOCK_ROWS, compare_in_tiles
from searchtrail.operators.ordering import top_n_per_group
from searchtrail.operators.skew import join_split
from searchtrail.storage.scratch import (
    Workspace,
    materialize,
    materialize_if_nonempty,
    eager_shuffle_cleanup,
)

MINHASHES_PER_HALF = 3

_SHINGLES_PER_BATCH = 2048
_PARITY_BITS_PER_SHINGLE = 4
# This many bytes of text count as one extra row in a block, which bounds memory use per tile.
_BYTES_PER_ROW = 16 << 10
_SKETCH_TYPE = pa.struct(
    {
        "n_shingles": pa.int64(),
        "fingerprint": pa.binary(),
        "halves": pa.list_(pa.int64()),
    }
)
_LINKS_SCHEMA = pa.schema({"one": pa.int64(), "other": pa.int64()})


@dataclass(frozen=True)
class MinHashConfig:
    """Similarity and recall settings for near-duplicate detection.

    Two texts are near duplicates if their sets of `shingle_words`-word shingles have a Jaccard
    similarity of at least `threshold`. `miss_rate` is the probability that a pair at the threshold
    shares no LSH bucket; more similar pairs are missed less often.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    miss_rate: float = 1e-5
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            self.shingle_words < 1
            or not 0 < self.threshold <= 1
            or not 0 < self.miss_rate < 1
        ):
            raise ValueError(f"out of range: {self}")

    @property
    def collection_size(self) -> int:
        """Number of half keys per side. A pair is missed if either side has no matching key."""
        mismatch_prob = 1 - self.threshold**MINHASHES_PER_HALF
        return (
            math.ceil(math.log(self.miss_rate / 2, mismatch_prob))
            if mismatch_prob
            else 1
        )

    def holds_for(self, left: pa.Scalar, right: pa.Scalar) -> bool:
        """Check whether two texts meet the Jaccard threshold, using exact (unhashed) shingles."""

        def get_shingles(text: pa.Scalar) -> set[tuple[bytes, ...]]:
            words = text.as_buffer().to_pybytes().lower().split()
            return set(
                zip(
                    *(
                        words[offset:]
                        for offset in range(min(self.shingle_words, len(words)))
                    )
                )
            )

        left_set = get_shingles(left)
        right_set = get_shingles(right)
        return len(left_set & right_set) >= Fraction(str(self.threshold)) * len(
            left_set | right_set
        )


def find_near_duplicates(
    docs_df: DataFrame,
    config: MinHashConfig = MinHashConfig(),
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Cluster near duplicates and return `doc_id, n_shingles, component_id, kept` for every row.

    Each connected component of the near-duplicate graph is identified by its smallest id, which is
    marked as `kept`. Words are split on ASCII whitespace, with A-Z lower-cased. A text shorter than
    the shingle size is treated as a single shingle.

    Identical shingle sets are merged first. Each remaining text is then compared with the most
    central text in its buckets, which resolves a group of near-identical texts in linear time.
    Buckets that still span multiple components are searched exhaustively, in tiles. Every candidate
    pair is verified against the full shingle sets.

    Null and blank texts have no shingles and never match. Rows with a null id also never match, and
    are kept with a null component. Rows that share an id count as one document and can match through
    any of their texts; all of them are returned. Texts are never truncated. Empty input gives empty
    output.
    """
    docs_df = docs_df.select(col("doc_id").cast("long"), "text")
    docs_df = docs_df.withColumn("member", xxhash64("doc_id", "text"))
    with Workspace() as workspace, eager_shuffle_cleanup(docs_df.sparkSession):
        sketches_df = docs_df.select(
            "doc_id", "member", _compute_sketch("text", config).alias("sketch")
        )
        sketches_df = workspace.store(
            sketches_df.select("doc_id", "member", "sketch.*"), "sketches"
        )
        eligible_df = sketches_df.filter(
            col("doc_id").isNotNull() & (col("n_shingles") > 0)
        )
        representatives_df = eligible_df.groupBy("fingerprint").agg(
            F.min(struct("doc_id", "member", "halves")).alias("first")
        )
        representatives_df = workspace.store(
            representatives_df.select("fingerprint", "first.*"), "firsts"
        )
        originals_df = representatives_df.select(
            "fingerprint", col("doc_id").alias("original")
        )
        exact_links_df = join_split(eligible_df, originals_df, ["fingerprint"]).select(
            "doc_id", "original"
        )

        shared_keys_df = workspace.store(
            _find_shared_half_keys(representatives_df, config.collection_size),
            "sharers",
        )
        candidates_df = workspace.store(_find_bucket_centres(shared_keys_df), "guesses")
        merged_buckets_df = workspace.store(
            _merge_buckets_by_centre(candidates_df), "circles"
        )
        member_keys_df = merged_buckets_df.select("member").distinct()
        texts_df = workspace.store(
            semi_join_by_hash(docs_df, col("member"), member_keys_df).distinct(),
            "texts",
        )

        components_df = find_connected_components(
            exact_links_df.union(
                _verify_candidate_pairs(candidates_df, texts_df, config)
            ),
            workspace,
        )
        remaining_links_df = _find_remaining_links(
            merged_buckets_df, texts_df, components_df, config, block_rows, workspace
        )
        components_df = find_connected_components(
            components_df.union(remaining_links_df), workspace
        )
        labelled_df = with_component(
            sketches_df.select("doc_id", "n_shingles"), "doc_id", components_df
        )
        return materialize(labelled_df, "near-duplicates")


def drop_near_duplicates(
    docs_df: DataFrame, config: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Keep one row per component found by `find_near_duplicates`, preserving all columns.

    If several rows share the retained id, the one with the longest text is kept. Rows with a null
    id are always kept.
    """
    grouped_by_id = (
        find_near_duplicates(docs_df, config)
        .filter(col("doc_id").isNotNull())
        .groupBy("doc_id")
    )
    id_stats_df = grouped_by_id.agg(
        bool_and("kept").alias("kept"), count("*").alias("rows")
    )
    duplicate_ids_df = materialize(
        id_stats_df.filter(~col("kept") | (col("rows") > 1)), "duplicate-ids"
    )
    rows_df = docs_df.select("doc_id", struct("*").alias("row"))
    unaffected_df = rows_df.join(duplicate_ids_df, "doc_id", "left_anti")

    repeated_ids_df = materialize_if_nonempty(
        duplicate_ids_df.filter("kept"), "repeated-ids"
    )
    longest_first = [length("row.text").desc(), "row.text"]
    deduped_df = top_n_per_group(
        join_split(rows_df, repeated_ids_df, ["doc_id"]), ["doc_id"], longest_first, 1
    )
    return unaffected_df.select("row.*").union(deduped_df.select("row.*"))


def _compute_sketch(text_col: str, config: MinHashConfig) -> Column:
    """Compute a text's shingle count, shingle set fingerprint and half keys (left, then right)."""
    num_half_keys = 2 * config.collection_size
    rng = np.random.default_rng(config.seed)
    shape = (2, num_half_keys, MINHASHES_PER_HALF)
    hash_multipliers, key_multipliers = (
        rng.integers(2**64, size=shape, dtype=np.uint64) | 1
    )

    def build_sketch(word_hashes: np.ndarray) -> tuple:
        shingles = hash_shingles(word_hashes, config.shingle_words)
        minhashes = np.full_like(hash_multipliers, 2**64 - 1)
        for start in range(0, len(shingles), _SHINGLES_PER_BATCH):
            permuted = (
                hash_multipliers[..., None]
                * shingles[start : start + _SHINGLES_PER_BATCH]
            )
            minhashes = np.minimum(minhashes, permuted.min(axis=-1))
        half_keys = (minhashes * key_multipliers).sum(axis=1).view(np.int64)
        return len(shingles), xxhash.xxh3_128_digest(shingles), half_keys

    return apply_text_udf(
        text_col, lambda texts: list(map(build_sketch, hash_words(texts))), _SKETCH_TYPE
    )


def _find_shared_half_keys(
    representatives_df: DataFrame, collection_size: int
) -> DataFrame:
    """Collect each text's shared half keys as `lefts` and `rights`; unique keys cannot match.

    `centrality` sums the number of texts with each key. It is highest for the text that the near
    duplicates derive from.
    """
    half_keys_df = representatives_df.select(
        "doc_id", "member", posexplode("halves").alias("place", "half")
    )
    shared_counts_df = half_keys_df.groupBy("half").count().filter(col("count") > 1)
    is_left = col("place") < collection_size
    return (
        join_split(half_keys_df, shared_counts_df, ["half"])
        .groupBy("doc_id", "member")
        .agg(
            collect_list(when(is_left, col("half"))).alias("lefts"),
            collect_list(when(~is_left, col("half"))).alias("rights"),
            F.sum("count").alias("centrality"),
        )
        .filter((size("lefts") > 0) & (size("rights") > 0))
    )


def _assign_buckets(shared_keys_df: DataFrame) -> DataFrame:
    """Emit one row per LSH table, hashing each left/right half key pair into a `bucket`."""
    key_pairs_df = shared_keys_df.withColumn("left", explode("lefts")).withColumn(
        "right", explode("rights")
    )
    return key_pairs_df.withColumn("bucket", xxhash64("left", "right"))


def _find_bucket_centres(shared_keys_df: DataFrame) -> DataFrame:
    """Find each member's bucket `centres`, excluding itself, with the most central as `partner`."""
    members_df = _assign_buckets(shared_keys_df)
    centres_df = members_df.groupBy("bucket").agg(
        F.max(struct("centrality", "member")).alias("centre")
    )
    return (
        join_split(members_df, centres_df, ["bucket"])
        .filter(col("member") != col("centre.member"))
        .groupBy("member")
        .agg(collect_set("centre").alias("centres"))
        .select("member", array_max("centres")["member"].alias("partner"), "centres")
    )


def _merge_buckets_by_centre(candidates_df: DataFrame) -> DataFrame:
    """Merge buckets that share a centre into one `bucket`, keyed by that centre.

    Similar texts collide in many tables. Merging deduplicates collisions without losing any pair.
    """
    memberships_df = candidates_df.select(
        explode("centres.member").alias("bucket"), "member"
    )
    return memberships_df.select(
        "bucket", explode(array("member", "bucket")).alias("member")
    ).distinct()


def _find_remaining_links(
    merged_buckets_df: DataFrame,
    texts_df: DataFrame,
    components_df: DataFrame,
    config: MinHashConfig,
    block_rows: int,
    workspace: Workspace,
) -> DataFrame:
    """Find enough cross-component links to connect all near duplicates in each merged bucket."""
    weight = (1 + octet_length("text") / _BYTES_PER_ROW).alias("weight")
    labels_df = with_component(
        texts_df.select("doc_id", "member", weight), "doc_id", components_df
    )
    labels_df = workspace.store(labels_df, "labels")
    members_df = merged_buckets_df.join(labels_df, "member")
    component_sizes_df = members_df.groupBy("bucket", "component_id").agg(
        count("*").alias("size")
    )
    bucket_stats_df = component_sizes_df.groupBy("bucket").agg(
        count("*").alias("parts"),
        F.max(struct("size", "component_id"))["component_id"].alias("largest"),
    )
    mixed_buckets_df = join_split(
        members_df, bucket_stats_df.filter("parts > 1"), ["bucket"]
    )
    in_largest_component = (col("component_id") == col("largest")).alias("settled")
    mixed_buckets_df = workspace.store(
        mixed_buckets_df.select("bucket", "member", "weight", in_largest_component),
        "mixed-buckets",
    )

    payload_df = texts_df.select("member", "text").join(
        labels_df.select("member", "component_id"), "member"
    )
    return compare_in_tiles(
        mixed_buckets_df,
        payload_df,
        lambda left, right: _build_spanning_forest(left, right, config),
        _LINKS_SCHEMA,
        block_rows,
    )


def _build_spanning_forest(
    left: pa.Table, right: pa.Table, config: MinHashConfig
) -> pa.Table:
    """Build a spanning forest of the near-duplicate links between the components of two blocks.

    Pairs are pruned by set size, parity bitmap and shingle hashes, then verified on the texts.
    """
    tile = left if left is right else pa.concat_tables([left, right])
    texts = tile["text"].combine_chunks()
    component_ids = tile["component_id"].to_numpy().copy()
    hashed_texts = (
        word_hashes
        for batch in iter_text_slices(texts)
        for word_hashes in hash_words(batch)
    )
    shingle_sets = [
        hash_shingles(word_hashes, config.shingle_words) for word_hashes in hashed_texts
    ]
    sizes = np.array(list(map(len, shingle_sets)))
    right_rows = np.arange(len(tile) - len(right), len(tile))
    max_diff_ratio = (1 - config.threshold) / (1 + config.threshold) + 1e-9

    def is_near_duplicate(left_row: int, right_row: int) -> bool:
        diff_size = len(
            np.setxor1d(
                shingle_sets[left_row], shingle_sets[right_row], assume_unique=True
            )
        )
        passes_hash_filter = diff_size <= max_diff_ratio * (
            sizes[left_row] + sizes[right_row]
        )
        return passes_hash_filter and config.holds_for(
            texts[left_row], texts[right_row]
        )

    links = []
    size_bins = np.log2(sizes[: len(left)]).astype(int)
    for size_bin in np.unique(size_bins).tolist():
        min_size = 2**size_bin * config.threshold - 1
        max_size = 2 * 2**size_bin / config.threshold
        candidates = right_rows[
            (sizes[right_rows] >= min_size) & (sizes[right_rows] <= max_size)
        ]
        if not len(candidates):
            continue
        num_bits = max(64, _PARITY_BITS_PER_SHINGLE << (size_bin + 1))
        bitmaps = np.array(
            [
                _build_parity_bitmap(shingle_sets[right_row], num_bits)
                for right_row in candidates
            ]
        )
        for left_row in np.flatnonzero(size_bins == size_bin):
            hamming_distances = np.bitwise_count(
                bitmaps ^ _build_parity_bitmap(shingle_sets[left_row], num_bits)
            ).sum(axis=1)
            needs_comparison = (candidates > left_row) & (
                component_ids[candidates] != component_ids[left_row]
            )
            for right_row in candidates[
                needs_comparison
                & (
                    hamming_distances
                    <= max_diff_ratio * (sizes[left_row] + sizes[candidates])
                )
            ]:
                if component_ids[right_row] != component_ids[
                    left_row
                ] and is_near_duplicate(left_row, right_row):
                    links.append(
                        {
                            "one": component_ids[left_row],
                            "other": component_ids[right_row],
                        }
                    )
                    component_ids[component_ids == component_ids[right_row]] = (
                        component_ids[left_row]
                    )
    return pa.Table.from_pylist(links, _LINKS_SCHEMA)


def _build_parity_bitmap(shingles: np.ndarray, num_bits: int) -> np.ndarray:
    """Build a bitmap in which each shingle toggles one bit.

    The Hamming distance between two bitmaps is a lower bound on the number of differing shingles.
    """
    toggle_counts = np.bincount(
        (shingles % num_bits).astype(np.intp), minlength=num_bits
    )
    return np.packbits(toggle_counts.astype(np.uint8) & 1).view(np.uint64)


def _verify_candidate_pairs(
    pairs_df: DataFrame, texts_df: DataFrame, config: MinHashConfig
) -> DataFrame:
    """Return the document ids of the `member`/`partner` pairs that are near duplicates."""

    @arrow_udf("boolean")
    def is_near_duplicate(left_texts: pa.Array, right_texts: pa.Array) -> pa.Array:
        return pa.array(
            list(map(config.holds_for, left_texts, right_texts)), pa.bool_()
        )

    texts_df = texts_df.select("member", "doc_id", "text")
    joined_df = join_split(pairs_df, texts_df, ["member"])
    joined_df = join_split(
        joined_df, texts_df.toDF("partner", "partner_id", "partner_text"), ["partner"]
    )
    return joined_df.filter(is_near_duplicate("text", "partner_text")).select(
        "doc_id", "partner_id"
    )
