"""Louvain half sweep over blocks of nodes, each holding a bounded share of the edges."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, coalesce, col, lit, pmod, when, xxhash64

from searchtrail.graphs.parcels import (
    PACKED_BLOCK_SCHEMA,
    apply_per_block,
    pack_rows,
    to_packed_blocks,
    unpack_rows,
)

_SWEEP_RESULT_SCHEMA = PACKED_BLOCK_SCHEMA.append(
    pa.field("earlier_gain", pa.float64())
)


@dataclass(frozen=True)
class LouvainSweeper:
    """Runs Louvain local moves on nodes partitioned by node id modulo `blocks`.

    Candidate moves for hubs (degree above `hub_degree`) are partitioned by label instead, which
    spreads them across all blocks.
    """

    blocks: int
    hub_degree: int
    penalty: float

    def sweep(
        self, edges: DataFrame, hubs: DataFrame, labels: DataFrame, sweep_index: int
    ) -> DataFrame:
        """Update the labels of half the nodes. Updating all at once would make neighbors swap labels.

        `labels` and the result are packed blocks of `node, degree, label`. `earlier_gain` sums to
        the total gain of the pre-sweep labels over placing each node in a singleton community.
        """
        is_active = pmod(xxhash64(lit(sweep_index // 2), "node"), 2) == sweep_index % 2
        active_edges = edges.filter(is_active & (col("node") != col("to")))
        for endpoint in ("node", "to"):
            hub_flags = hubs.select(
                col("node").alias(endpoint), lit(1).alias(f"{endpoint}_is_hub")
            )
            active_edges = active_edges.join(broadcast(hub_flags), endpoint, "left")
        # Hub labels are replicated to every block, so edges to a hub need not be co-located.
        partition_key = when(col("to_is_hub") == 1, col("node")).otherwise(col("to"))
        is_hub = coalesce("node_is_hub", lit(0))
        active_edges = active_edges.select(
            partition_key, col("to") - partition_key, "node", "weight", is_hub
        )
        active_edges = to_packed_blocks(
            active_edges.toDF("place", "offset", "node", "weight", "is_hub"),
            self.blocks,
        )

        labels = labels.select(PACKED_BLOCK_SCHEMA.names)
        volumes = apply_per_block(
            self._volumes, apply_per_block(self._partial_volumes, labels)
        )
        candidates = apply_per_block(self._offers, active_edges, labels, volumes)
        return apply_per_block(
            self._settled,
            apply_per_block(self._choices, candidates),
            schema=_SWEEP_RESULT_SCHEMA,
        )

    def _partial_volumes(self, block: int, labels: pa.Table) -> pa.Table:
        """Sum this block's degrees by label, and route the sums and hub ids to each label's block."""
        node, degree, label = unpack_rows(labels, 3)
        hub = np.where(degree > self.hub_degree, node, 0)
        (label, hub), (volume,) = _summed([label, hub], [degree])
        return pack_rows(
            label % self.blocks, label, volume, hub, np.full_like(label, block)
        )

    def _volumes(self, _block: int, partial_volumes: pa.Table) -> pa.Table:
        """Route each label's total volume to its source blocks, replicating hub rows to all blocks."""
        label, partial_volume, hub, source_block = unpack_rows(partial_volumes, 4)
        (unique_labels,), (total_volumes,) = _summed([label], [partial_volume])
        label_volumes = np.array(
            [label, total_volumes[np.searchsorted(unique_labels, label)], hub]
        )
        return pack_rows(*self._to_all(hub > 0, source_block, label_volumes))

    def _offers(
        self, _block: int, edges: pa.Table, labels: pa.Table, volumes: pa.Table
    ) -> pa.Table:
        """Emit each node's candidate labels: those of its neighbors and its current one.

        Only the row for the current label carries the node's degree.
        """
        partition_key, offset, source_node, weight, is_hub = unpack_rows(edges, 5)
        node, degree, current_label = unpack_rows(labels, 3)
        volume_labels, volume, hub = unpack_rows(volumes, 3)
        lookup_nodes = np.append(node, hub[hub > 0])
        lookup_labels = np.append(current_label, volume_labels[hub > 0])
        volume = volume[_find_indices(volume_labels, lookup_labels)]

        indices = _find_indices(lookup_nodes, partition_key + offset)
        target_blocks = (
            np.where(is_hub, lookup_labels[indices], source_node) % self.blocks
        )
        moves = [
            target_blocks,
            source_node,
            lookup_labels[indices],
            volume[indices],
            weight,
            np.zeros_like(weight),
        ]
        current = np.array(
            [node, current_label, volume[: len(node)], np.zeros_like(node), degree]
        )
        current = self._to_all(degree > self.hub_degree, node % self.blocks, current)
        return pa.concat_tables([pack_rows(*moves), pack_rows(*current)])

    def _choices(self, block: int, candidates: pa.Table) -> pa.Table:
        """Select each node's best candidate in this block.

        The gain is retained only for hubs, whose candidates must also be compared across blocks.
        """
        node, label, volume, *values = unpack_rows(candidates, 5)
        (node, label, volume), (edge_weight, own_degree) = _summed(
            [node, label, volume], values
        )
        nodes, (degrees,) = _summed([node], [own_degree])
        degree = degrees[np.searchsorted(nodes[0], node)]
        gain = edge_weight - self.penalty * degree * (volume - own_degree)

        is_hub = degree > self.hub_degree
        best = _select_best_moves(node, gain, label)
        previous_gain = np.zeros(len(best))
        previous_gain[0] = gain[
            (own_degree > 0) & (~is_hub | (label % self.blocks == block))
        ].sum()
        gains = np.array([np.where(is_hub, gain, 0)[best], previous_gain]).view(
            np.int64
        )
        return pack_rows(
            node[best] % self.blocks, node[best], degree[best], label[best], *gains
        )

    def _settled(self, _block: int, candidates: pa.Table) -> pa.Table:
        columns = unpack_rows(candidates, 5)
        (node, _, label), (gain, previous_gain) = columns[:3], columns[3:].view(float)
        best = columns[:3, _select_best_moves(node, gain, label)]
        return pack_rows(best[0] % self.blocks, *best).append_column(
            _SWEEP_RESULT_SCHEMA[-1], [[previous_gain.sum()]]
        )

    def _to_all(
        self, mask: np.ndarray, target_blocks: np.ndarray, columns: np.ndarray
    ) -> np.ndarray:
        """Prepend the target block to each row, replicating rows selected by `mask` to all blocks."""
        replicas = np.tile(columns[:, mask], self.blocks)
        replica_blocks = np.repeat(np.arange(self.blocks), mask.sum())
        unreplicated = np.vstack([target_blocks, columns])[:, ~mask]
        return np.hstack([unreplicated, np.vstack([replica_blocks, replicas])])


def _summed(
    keys: list[np.ndarray], values: list[np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct keys and the sums of their values. Keys must be non-negative."""
    order = np.lexsort(keys[::-1])
    sorted_keys = np.array(keys)[:, order]
    group_starts = np.flatnonzero(np.diff(sorted_keys, prepend=-1).any(axis=0))
    return sorted_keys[:, group_starts], np.add.reduceat(
        np.array(values)[:, order], group_starts, axis=1
    )


def _find_indices(values: np.ndarray, search_values: np.ndarray) -> np.ndarray:
    order = np.argsort(values)
    return order[np.searchsorted(values[order], search_values)]


def _select_best_moves(
    node: np.ndarray, gain: np.ndarray, label: np.ndarray
) -> np.ndarray:
    """Return the index of each node's highest-gain row, breaking ties by highest label."""
    order = np.lexsort((label, gain, node))
    return order[np.diff(node[order], append=-1) != 0]
