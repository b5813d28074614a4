"""Mix sources to target weights using full copies and Pareto order sampling.

Each source is copied in full as many times as its target allows. The remainder is sampled without
replacement: each document has an inclusion probability proportional to its priority, and is ranked
by the odds of a uniform random number divided by its inclusion odds. The sample is a prefix of that
ranking, limited by a word budget.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    asc_nulls_last,
    coalesce,
    col,
    count,
    explode,
    floor,
    get,
    greatest,
    least,
    lit,
    log,
    log1p,
    nanvl,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
)

from searchtrail.functions.arrays import constant_array
from searchtrail.llm.columns import word_count
from searchtrail.operators.ordering import (
    with_global_row_number,
    with_running_aggregates,
)
from searchtrail.operators.skew import join_split
from searchtrail.storage.scratch import Workspace, materialize

# Approximate number of ranked documents per chunk when computing a source's running sum.
_RANKS_PER_CHUNK = 128
# Larger in magnitude than any log-odds value.
_RANK_BOUND = 1000.0


@dataclass(frozen=True, eq=False)
class MixtureConfig:
    """Configuration for a source mixture.

    A budget of `total` times the corpus word count is split by `weights` (`source, weight`). Each
    source is capped at `max_copies` times its own word count; the excess is redistributed by weight.
    `priority` is a column expression over the documents and defaults to their word count.
    """

    weights: DataFrame
    total: float = 1.0
    max_copies: int = 2
    priority: Column | None = None
    seed: int = 0


def cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign weights from `cycle` round-robin to sources in code point order, nulls last."""
    sources = with_global_row_number(
        docs.select("source").distinct(), [asc_nulls_last("source")], "number"
    )
    cycle_index = ((col("number") - 1) % len(cycle)).cast("int")
    return sources.select(
        "source", get(constant_array(cycle, "double"), cycle_index).alias("weight")
    )


def compute_mixture(docs: DataFrame, config: MixtureConfig) -> DataFrame:
    """Return `doc_id, source, size, source_size, target, copies` per row, with sizes in words.

    The sampled prefix stays within the target, and lower-ranked documents that still fit fill the
    gap. A source therefore misses its target by at most half a document, and usually by a few words.
    A document longer than its source's entire target is selected only if that minimises the error.
    Random numbers are hashes of the seed, id and text, so results are deterministic regardless of
    partitioning.

    Null is treated as a regular source. Sources without a positive weight contribute nothing. Null
    and blank texts have size 0 and, like documents without a positive priority, appear only in full
    copies. Rows with the same id and text share a rank and are sampled as one unit. Null ids are
    allowed, texts are never truncated, and empty input returns an empty result.
    """
    doc_stats = materialize(docs.select("doc_id", *_sampling_columns(config)), "sizes")
    allocated = _with_copies(doc_stats, *_build_sampling_plan(doc_stats, config))
    source = col("key")[0].alias("source")
    return allocated.select("doc_id", source, "size", "source_size", "target", "copies")


def mix_documents(docs: DataFrame, config: MixtureConfig) -> DataFrame:
    """Repeat each row by its copy count from `compute_mixture`, preserving all columns.

    The count depends only on the row's values and its source's plan, so texts need not be shuffled.
    """
    with Workspace() as workspace:
        plan = _build_sampling_plan(
            workspace.store(docs.select(*_sampling_columns(config)), "sizes"), config
        )
    allocated = _with_copies(
        docs.select(struct("*").alias("row"), *_sampling_columns(config)), *plan
    )
    return allocated.select("row", explode(array_repeat(lit(0), "copies"))).select(
        "row.*"
    )


def _sampling_columns(config: MixtureConfig) -> list[Column]:
    size = word_count("text")
    priority = size if config.priority is None else config.priority
    hash_bits = shiftrightunsigned(xxhash64(lit(config.seed), "doc_id", "text"), 12)
    return [
        _source_key(),
        size.alias("size"),
        greatest(nanvl(priority.cast("double"), lit(0)), lit(0)).alias("priority"),
        ((hash_bits + 0.5) / 2.0**52).alias("draw"),
    ]


def _source_key() -> Column:
    """Wrap `source` in an array to build a null-safe join key."""
    return array("source").alias("key")


def _build_sampling_plan(
    doc_stats: DataFrame, config: MixtureConfig
) -> tuple[DataFrame, DataFrame]:
    """Return the per-source plan (target, full copies, `last_rank` cutoff) and gap-fill ranks."""
    size = col("size")
    rank = col("rank")
    remainder = col("remainder")
    with Workspace() as workspace:
        targets = _compute_source_targets(doc_stats, config, workspace)
        sources = workspace.store(
            _allocate_copies(doc_stats, targets, config.max_copies), "allocation"
        )
        ranked = join_split(doc_stats, sources, ["key"]).withColumn(
            "rank", _pareto_rank()
        )
        units = ranked.filter(rank.isNotNull()).groupBy(
            "key", "rank", "remainder", "rows"
        )
        units = workspace.store(units.agg(F.sum(size).alias("size")), "ranks")

        prefix = (
            _with_cumulative_size(units)
            .filter(col("through") <= remainder)
            .groupBy("key")
        )
        cutoffs = prefix.agg(
            F.max(rank).alias("last_rank"), F.max("through").alias("sampled")
        )
        cutoffs = workspace.store(cutoffs, "fronts")

        gap = (remainder - coalesce("sampled", lit(0))).alias("gap")
        is_after_cutoff = col("last_rank").isNull() | (rank > col("last_rank"))
        unsampled = join_split(units, cutoffs, ["key"], "left").filter(is_after_cutoff)
        gap_fill_ranks = _select_gap_fill_ranks(
            unsampled.select("key", rank, "rows", size, gap), workspace
        )
        plan = sources.join(cutoffs, "key", "left")
        return materialize(plan, "mix"), materialize(gap_fill_ranks, "closing-ranks")


def _with_cumulative_size(units: DataFrame) -> DataFrame:
    """Add `through`, the inclusive running word count per source in rank order."""
    # Ranks follow a logistic distribution, so their density never exceeds 1/4.
    chunk = floor(col("rank") * col("rows") / (4 * _RANKS_PER_CHUNK))
    return with_running_aggregates(
        units, ["key"], chunk, ["rank"], through=(F.sum, col("size"))
    )


def _select_gap_fill_ranks(unsampled: DataFrame, workspace: Workspace) -> DataFrame:
    """Return `key, rank` for the greedy fill or best single unit, whichever is closer to `gap`."""
    size, gap = col("size"), col("gap")
    greedy_fill = _fill_gap_greedily(unsampled, workspace)
    greedy_totals = greedy_fill.groupBy("key").agg(F.sum(size).alias("filled"))
    closest = F.min(struct(F.abs(gap - size).alias("miss"), "rank")).alias("closest")
    best_single = (
        unsampled.groupBy("key", "gap").agg(closest).join(greedy_totals, "key", "left")
    )
    best_single = best_single.filter(
        col("closest.miss") < gap - coalesce("filled", lit(0))
    )
    best_single = workspace.store(best_single.select("key", "closest.rank"), "alone")
    return (
        join_split(greedy_fill, best_single, ["key"], "left_anti")
        .select("key", "rank")
        .union(best_single)
    )


def _fill_gap_greedily(unsampled: DataFrame, workspace: Workspace) -> DataFrame:
    """Select, in rank order, each sampling unit that fits the remaining `gap`.

    Each pass drops units larger than the gap and selects a prefix of the rest. The next gap is
    smaller than the first excluded unit, so gaps shrink geometrically under a random ordering.
    """
    size = col("size")
    gap = col("gap")
    cumulative_size = col("through")
    selected = unsampled.limit(0).withColumn("through", size)
    candidates = unsampled.filter(size <= gap)
    while not candidates.isEmpty():
        combined = workspace.store(
            selected.unionByName(_with_cumulative_size(candidates)), "in-turn"
        )
        selected = combined.filter(cumulative_size <= gap)
        gaps = selected.groupBy("key").agg(F.min(gap - cumulative_size).alias("gap"))
        candidates = join_split(
            combined.filter(cumulative_size > gap).drop("gap"), gaps, ["key"]
        )
        candidates = candidates.filter(size <= gap)
    return selected


def _allocate_copies(
    doc_stats: DataFrame, targets: DataFrame, max_copies: int
) -> DataFrame:
    """Split each target into `whole` copies of the documents that fit it, plus a `remainder`."""
    size = col("size")
    target = col("target")
    usable_size = col("usable")
    sources = (
        join_split(doc_stats, targets, ["key"])
        .groupBy(targets.columns)
        .agg(
            count("*").alias("rows"),
            F.sum(when(size <= target, size).otherwise(0)).alias("usable"),
            # Sum as decimals so the result does not depend on aggregation order.
            F.sum((col("priority") * size).cast("decimal(38, 12)"))
            .cast("double")
            .alias("mass"),
        )
    )
    uncapped_copies = coalesce(floor(try_divide(target, usable_size)), lit(0))
    full_copies = least(uncapped_copies, lit(max_copies)).cast("int")
    return sources.withColumns(
        {
            "whole": full_copies,
            "remainder": target - full_copies * usable_size,
            "is_spent": full_copies == max_copies,
        }
    )


def _compute_source_targets(
    doc_stats: DataFrame, config: MixtureConfig, workspace: Workspace
) -> DataFrame:
    """Compute each source's `target`, iteratively redistributing the excess from capped sources."""
    sources = doc_stats.groupBy("key").agg(F.sum("size").alias("source_size"))
    weights = config.weights.groupBy(_source_key()).agg(F.max("weight").alias("weight"))
    sources = workspace.store(sources.join(weights, "key", "left"), "sources")

    source_size = col("source_size")
    weight = greatest(col("weight").cast("decimal(28, 12)"), lit(0))
    cap = source_size * config.max_copies
    words_per_weight = 0.0
    while True:
        is_capped = cap <= words_per_weight * weight
        remaining_budget = config.total * F.sum(source_size) - F.sum(
            when(is_capped, cap).otherwise(0)
        )
        next_estimate = sources.agg(
            remaining_budget / F.sum(when(~is_capped & (weight > 0), weight))
        ).first()[0]
        if next_estimate is None or next_estimate <= words_per_weight:
            break
        words_per_weight = next_estimate
    return sources.select(
        "key", source_size, least(cap, words_per_weight * weight).alias("target")
    )


def _pareto_rank() -> Column:
    """Return log(random odds / inclusion odds), or null for a document that cannot be sampled.

    Inclusion probabilities are scaled so the expected word count equals the source's remainder.
    Documents whose probability reaches 1 rank first; those longer than the remainder rank last.
    """

    def log_odds(probability: Column) -> Column:
        return log(probability) - log1p(-probability)

    inclusion_prob = try_divide(col("priority") * col("remainder"), col("mass"))
    rank = log_odds(col("draw")) - log_odds(inclusion_prob)
    is_too_long = col("size") > col("remainder")
    rank = (
        when(is_too_long, rank + _RANK_BOUND)
        .when(inclusion_prob >= 1, -_RANK_BOUND)
        .otherwise(rank)
    )
    return when(~col("is_spent") | (col("size") > col("target")), rank)


def _with_copies(
    doc_stats: DataFrame, plan: DataFrame, gap_fill_ranks: DataFrame
) -> DataFrame:
    ranked = join_split(doc_stats, plan, ["key"], "left").withColumn(
        "rank", _pareto_rank()
    )
    ranked = join_split(
        ranked, gap_fill_ranks.withColumn("closes", lit(True)), ["key", "rank"], "left"
    )
    is_sampled = (col("rank") <= col("last_rank")) | col("closes")
    full_copies = when(col("size") <= col("target"), col("whole")).otherwise(0)
    return ranked.withColumn("copies", full_copies + when(is_sampled, 1).otherwise(0))
