"""Near-duplicate embedding detection using random-hyperplane LSH and exact cosine similarity.

A vector's *signature* has one sign bit per hyperplane. Only signatures are replicated to every hash
table. The full vector is sent only to the few buckets where its signature first collides with a
similar one, which avoids shuffling all vectors once per table.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.polynomial.polynomial import polypow
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count,
    exists,
    first,
    lit,
    md5,
    monotonically_increasing_id,
    posexplode,
    size,
    struct,
    unhex,
    when,
)

from searchtrail.llm.batches import as_list, as_matrix
from searchtrail.llm.columns import is_finite_vector
from searchtrail.llm.components import find_connected_components, with_component
from searchtrail.llm.tiles import BLOCK_ROWS, compare_in_tiles
from searchtrail.operators.skew import join_split
from searchtrail.storage.scratch import Workspace, materialize, eager_shuffle_cleanup

# Target number of unrelated vectors per bucket: enough to amortize a matrix multiplication.
BUCKET_ROWS = 256
MIN_BITS = 6
MIN_PLANES = 192

# Fraction of the false-negative budget (1 - `recall`) allocated to signature screening.
_SCREEN_SHARE = 0.01

_HASHES_SCHEMA = "keys array<bigint>, signature binary"
_BUCKET_TYPE = pa.struct({"table": pa.int32(), "key": pa.int64(), "width": pa.int32()})
_CANDIDATES_SCHEMA = pa.schema({"bucket": _BUCKET_TYPE, "member": pa.int64()})
_LINK_STATS_SCHEMA = pa.schema(
    {
        "member": pa.int64(),
        "links": pa.int64(),
        "first_id": pa.int64(),
        "reached": pa.int64(),
    }
)


@dataclass(frozen=True)
class HyperplaneLSH:
    """LSH tables that each hash a vector by its signs against `bits` random hyperplanes.

    There are `planes` hyperplanes in total. The Hamming distance between the signatures of near
    duplicates very rarely exceeds `max_flips`.
    """

    tables: int
    bits: int
    planes: int
    max_flips: int
    seed: int = 0

    @classmethod
    def sized_for(
        cls, num_vectors: int, threshold: float, recall: float, seed: int = 0
    ) -> HyperplaneLSH:
        """Choose enough bits to keep buckets small and tables to reach `recall` at `threshold`."""
        p_flip = math.acos(threshold) / math.pi
        p_miss = 1 - recall
        bits = max(MIN_BITS, (num_vectors // BUCKET_ROWS).bit_length())
        p_table_miss = 1 - (1 - p_flip) ** bits
        tables = (
            math.ceil(math.log(p_miss * (1 - _SCREEN_SHARE), p_table_miss))
            if p_table_miss
            else 1
        )
        planes = max(MIN_PLANES, tables * bits)
        flips_cdf = np.cumsum(polypow([1 - p_flip, p_flip], planes))
        max_flips = int(np.searchsorted(flips_cdf, 1 - p_miss * _SCREEN_SHARE))
        return cls(tables, bits, planes, max_flips, seed)

    def hashes(self, vector_col: str) -> Column:
        """Return a struct of each vector's bucket `keys` (one per table) and `signature`."""

        @arrow_udf(_HASHES_SCHEMA)
        def hash_vectors(vectors: pa.Array) -> pa.Array:
            dim = pc.max(pc.list_value_length(vectors)).as_py() or 0
            planes = np.random.default_rng(self.seed).normal(size=(dim, self.planes))
            signs = _rescale_vectors(vectors, dim) @ planes > 0
            offsets = np.arange(len(vectors) + 1) * self.tables
            keys = pa.ListArray.from_arrays(offsets, self.keys(signs).ravel())
            signatures = pa.array(map(bytes, np.packbits(signs, axis=1)), pa.binary())
            return pa.StructArray.from_arrays([keys, signatures], ["keys", "signature"])

        return hash_vectors(vector_col)

    def signs(self, block: pa.Table) -> np.ndarray:
        """Unpack each row's `signature` into sign bits."""
        packed = np.frombuffer(b"".join(as_list(block["signature"])), np.uint8)
        return np.unpackbits(packed.reshape(len(block), -1), axis=1, count=self.planes)

    def keys(self, signs: np.ndarray) -> np.ndarray:
        """Compute one bucket key per table for each row of sign bits."""
        by_table = signs[:, : self.tables * self.bits].reshape(
            -1, self.tables, self.bits
        )
        return by_table @ (1 << np.arange(self.bits))


def find_near_duplicate_vectors(
    vectors: DataFrame,
    threshold: float = 0.95,
    recall: float = 0.999,
    seed: int = 0,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Cluster near duplicates and return `vec_id, n_links, component_id, kept` for every row.

    Two rows are linked if they collide in a bucket and their double-precision cosine similarity is
    at least `threshold`. A pair at the threshold collides with probability `recall`, and more
    similar pairs with higher probability. Each connected component is identified by its smallest
    id, which is marked as `kept`.

    Identical vectors are deduplicated first and weighted by their count. Tasks return only link
    counts and one edge per vector, so the pairs of a dense cluster are never emitted.

    Vectors that are null, empty or zero, or contain a null or non-finite component, are never
    linked, and vectors of different dimensions are not linked to each other. Rows with a null id
    are also unlinked, and are kept with a null component. Duplicate rows count as ordinary copies,
    and rows with the same id belong to the same component. Empty input produces empty output.
    """
    if not 0 < threshold <= 1 or not 0 < recall < 1:
        raise ValueError("threshold must lie in (0, 1] and recall in (0, 1)")
    is_valid_vector = is_finite_vector("embedding") & exists(
        "embedding", lambda x: x != 0
    )
    fingerprint = unhex(md5(col("embedding").cast("string")))
    rows = vectors.select(
        col("vec_id").cast("long"),
        "embedding",
        when(col("vec_id").isNotNull() & is_valid_vector, fingerprint).alias(
            "fingerprint"
        ),
    )
    with Workspace() as workspace, eager_shuffle_cleanup(vectors.sparkSession):
        rows = workspace.store(rows, "vectors")
        by_fingerprint = rows.filter(col("fingerprint").isNotNull()).groupBy(
            "fingerprint"
        )
        distinct = by_fingerprint.agg(
            F.min("vec_id").alias("first_id"),
            count("*").alias("copies"),
            first("embedding").alias("embedding"),
        )
        lsh = HyperplaneLSH.sized_for(rows.count(), threshold, recall, seed)
        member = monotonically_increasing_id().alias("member")
        hashed = distinct.withColumn("hashes", lsh.hashes("embedding"))
        distinct = workspace.store(
            hashed.select(*distinct.columns, member, "hashes.*"), "distinct"
        )

        candidates = compare_in_tiles(
            _with_tile_defaults(_assign_buckets(distinct)),
            distinct.select("member", "signature"),
            lambda left, right: _screen_candidates(left, right, lsh),
            _CANDIDATES_SCHEMA,
            block_rows,
        )
        matches = compare_in_tiles(
            _with_tile_defaults(workspace.store(candidates.distinct(), "suspects")),
            distinct.drop("fingerprint", "keys"),
            lambda left, right: _link_near_duplicates(left, right, lsh, threshold),
            _LINK_STATS_SCHEMA,
            block_rows,
        )
        matches = workspace.store(matches, "findings")
        link_counts = matches.groupBy("member").agg(F.sum("links").alias("links"))
        fingerprint_stats = distinct.drop("embedding").join(
            link_counts, "member", "left"
        )
        n_links = coalesce(col("copies") - 1, lit(0)) + coalesce("links", lit(0))
        row_stats = join_split(rows, fingerprint_stats, ["fingerprint"], "left")
        row_stats = workspace.store(
            row_stats.select("vec_id", n_links.alias("n_links"), "first_id"), "links"
        )

        edges = row_stats.select("vec_id", "first_id").union(
            matches.select("first_id", "reached")
        )
        components = find_connected_components(edges, workspace)
        labelled = with_component(row_stats.drop("first_id"), "vec_id", components)
        return materialize(labelled, "near-duplicate-vectors")


def _assign_buckets(vectors: DataFrame) -> DataFrame:
    width = size("embedding").alias("width")
    keyed = vectors.select("member", width, posexplode("keys").alias("table", "key"))
    bucket = struct("table", "key", "width").alias("bucket")
    return keyed.select(bucket, "member")


def _with_tile_defaults(members: DataFrame) -> DataFrame:
    return members.withColumns({"weight": lit(1), "settled": lit(False)})


def _screen_candidates(left: pa.Table, right: pa.Table, lsh: HyperplaneLSH) -> pa.Table:
    """Return the members whose signature first collides with a similar one in this bucket."""
    left_signs, right_signs = (
        2 * lsh.signs(block).astype(np.float32) - 1 for block in (left, right)
    )
    is_similar = left_signs @ right_signs.T >= lsh.planes - 2 * lsh.max_flips
    tile, src, dst = _find_first_collisions(left, right, is_similar, lsh)
    has_collision = np.bincount(np.append(src, dst), minlength=len(tile)) > 0
    return (
        tile.select(_CANDIDATES_SCHEMA.names)
        .filter(has_collision)
        .cast(_CANDIDATES_SCHEMA)
    )


def _find_first_collisions(
    left: pa.Table, right: pa.Table, is_similar: np.ndarray, lsh: HyperplaneLSH
) -> tuple[pa.Table, np.ndarray, np.ndarray]:
    """Return the combined blocks and the row indices of similar pairs with no earlier collision."""
    src, dst = np.nonzero(np.triu(is_similar, 1) if left is right else is_similar)
    tile = left if left is right else pa.concat_tables([left, right])
    dst += len(tile) - len(right)
    for earlier_keys in lsh.keys(lsh.signs(tile)).T[
        : tile["bucket"][0]["table"].as_py()
    ]:
        is_new = earlier_keys[src] != earlier_keys[dst]
        src, dst = src[is_new], dst[is_new]
    return tile, src, dst


def _link_near_duplicates(
    left: pa.Table, right: pa.Table, lsh: HyperplaneLSH, threshold: float
) -> pa.Table:
    """Return the link count and smallest connected id of each linked vector in two blocks.

    A pair is counted only in the first hash table where it collides.
    """
    dim = left["bucket"][0]["width"].as_py()
    left_vecs, right_vecs = (
        _rescale_vectors(block["embedding"], dim) for block in (left, right)
    )
    norms = np.outer(
        np.linalg.norm(left_vecs, axis=1), np.linalg.norm(right_vecs, axis=1)
    )
    tile, src, dst = _find_first_collisions(
        left, right, left_vecs @ right_vecs.T / norms >= threshold, lsh
    )

    members, ids, copies = (
        tile[name].to_numpy() for name in ("member", "first_id", "copies")
    )
    n_links = np.bincount(src, copies[dst], len(tile)) + np.bincount(
        dst, copies[src], len(tile)
    )
    columns = (
        members,
        n_links.astype(np.int64),
        ids,
        _min_connected_ids(ids, src, dst),
    )
    return pa.table(
        [column[n_links > 0] for column in columns], schema=_LINK_STATS_SCHEMA
    )


def _min_connected_ids(ids: np.ndarray, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return the smallest id in each row's component, given edges between rows `src` and `dst`."""
    min_ids = ids.copy()
    while (min_ids[src] != min_ids[dst]).any():
        np.minimum.at(min_ids, src, min_ids[dst])
        np.minimum.at(min_ids, dst, min_ids[src])
    return min_ids


def _rescale_vectors(vectors: pa.Array | pa.ChunkedArray, dim: int) -> np.ndarray:
    """Convert vectors to float64 and scale each by a power of two so squaring cannot overflow."""
    matrix = as_matrix(vectors, dim).astype(np.float64)
    _, exponents = np.frexp(np.abs(matrix).max(axis=1, keepdims=True, initial=0))
    return np.ldexp(matrix, -exponents)
