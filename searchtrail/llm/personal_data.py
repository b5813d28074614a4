"""Detect personal data (PII) using seed regexes and context pattern bootstrapping.

Email addresses, IP addresses, card numbers and phone numbers are the seeds. The surrounding words
are context patterns, which form a bipartite graph with the values they match. A pattern's confidence
is the average over its values, and a value's is the maximum over its patterns. Iterating propagates
confidence from the seeds to identifiers in unknown formats.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    desc,
    explode,
    forall,
    get,
    inline,
    least,
    left,
    length,
    lit,
    lower,
    monotonically_increasing_id,
    regexp_extract_all,
    regexp_replace,
    reverse,
    right,
    sort_array,
    split,
    struct,
    transform,
    translate,
    try_element_at,
    when,
)

from searchtrail.functions.arrays import bind
from searchtrail.operators.skew import join_split
from searchtrail.storage.scratch import Workspace, materialize

# Lookbehinds and possessive quantifiers keep matching linear and avoid stack overflows on any input.
SEED_PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[ -]?[0-9]){15,}+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
DISCOVERED_KIND = "identifier"
KINDS = (*SEED_PATTERNS, DISCOVERED_KIND)

# Candidate identifiers: six or more letters, digits and separators, including at least two digits.
_CANDIDATE_PATTERN = r"(?<![\p{L}0-9_./=+@-])(?=(?:[\p{L}_./=+@-]*+[0-9]){2})[\p{L}0-9_./=+@-]{5,}[\p{L}0-9]"
# Broad candidates: any token other than a plain word or a small number, plus trailing digit groups
# and parts after a spelled-out "at" or "dot". These never end inside a `_CANDIDATE_PATTERN` match.
_OBFUSCATED_SEPARATOR = (
    r"(?i: ?[\[({<](?:at|dot|[@.])[\])}>] ?| at (?=[\p{L}0-9-]++ dot )| dot )"
)
_BROAD_CANDIDATE_PATTERN = (
    r"(?<![\p{L}0-9_./=+@-])"
    r"(?=(?:[ ()./+-]{0,2}+[0-9]){6}|[0-9][0-9_./=+@-]*+\p{L}|[@_]++[\p{L}0-9]"
    rf"|\p{{L}}[\p{{L}}/=+-]*+(?:[0-9]|[_.@]++[\p{{L}}0-9]|{_OBFUSCATED_SEPARATOR}[\p{{L}}0-9]))"
    r"(?:\((?=\+?[0-9]++\)[ -]?[0-9]))?[_./=+@-]*+[\p{L}0-9]++"
    rf"(?:(?:[_./=+@-]++|{_OBFUSCATED_SEPARATOR}|(?<=[0-9])(?:\)[ -]?| ?\(| )(?=[0-9]))[\p{{L}}0-9]++)*+"
)
_CONTEXT_CHARS = 64
_CONFIDENCE_TYPE = "decimal(7, 6)"


def find_personal_data(
    docs: DataFrame, passes: int = 3, min_confidence: float = 0.7
) -> DataFrame:
    """Return `doc_id` and personal data `spans` (`kind, start, end, confidence`) for each row.

    Offsets are zero-based code points with an exclusive end. Spans are sorted in `KINDS` order, then
    by start. Seeds are the leftmost non-overlapping matches of a format that pass its validation,
    and have confidence 1. Invalid matches lower their context patterns' confidence and are never
    reported. A discovered identifier never overlaps a seed. To limit semantic drift, it is at most
    `passes` pattern hops from a seed, and each of those patterns must reach `min_confidence`.

    An identifier is any token except a plain word or a number under six digits: a key, a handle, an
    address with "at" spelled out, or space-separated digit groups. Nested identifiers are omitted.

    Null and empty texts have no spans. Seeds of different kinds may overlap. Each value counts once
    per pattern, so duplicate rows get spans but add no evidence. Null and duplicate ids are
    preserved, texts are never truncated, and empty input returns an empty result.
    """
    text = col("text")
    formats = enumerate([*SEED_PATTERNS.values(), _CANDIDATE_PATTERN])
    matches = when(
        text.rlike("[0-9@]"), concat(*(_extract_matches(text, *fmt) for fmt in formats))
    )
    matches = concat(
        coalesce(matches, array()),
        _extract_matches(text, len(KINDS), _BROAD_CANDIDATE_PATTERN),
    )
    with Workspace() as workspace:
        row_id = monotonically_increasing_id().alias("row")
        scanned = workspace.store(
            docs.select(row_id, "doc_id", matches.alias("matches")), "matches"
        )
        mentions = workspace.store(_extract_mentions(scanned), "mentions")
        # Broad candidates dilute pattern confidence, so also score the more precise ones separately.
        strict_mentions = mentions.filter(col("kind") < len(KINDS))
        strict_scores = workspace.store(
            _bootstrap_confidence(strict_mentions, passes, min_confidence, workspace),
            "surer",
        )
        discovered = strict_scores.union(
            _bootstrap_confidence(mentions, passes, min_confidence, workspace)
        )
        discovered = discovered.groupBy("value").agg(F.max("trust").alias("trust"))
        discovered = workspace.store(discovered, "discovered")

        is_seed = col("is_seed")
        confidence = when(is_seed, 1.0).when(
            is_seed.isNull(), col("trust").cast("double")
        )
        spans = (
            join_split(mentions, discovered, ["value"], "left")
            .withColumn("confidence", confidence)
            .filter(col("confidence").isNotNull())
            .withColumn("kind", least("kind", lit(KINDS.index(DISCOVERED_KIND))))
            .transform(_drop_nested_spans)
            .groupBy("row")
            .agg(
                collect_list(struct("kind", "start", "end", "confidence")).alias(
                    "spans"
                )
            )
        )
        kind_names = array(*map(lit, KINDS))
        named_spans = transform(
            sort_array(coalesce("spans", array())),
            lambda span: span.withField("kind", get(kind_names, span["kind"])),
        )
        result = scanned.join(spans, "row", "left").select(
            "doc_id", named_spans.alias("spans")
        )
        return materialize(result, "personal-data")


def _drop_nested_spans(spans: DataFrame) -> DataFrame:
    """Deduplicate spans and drop those contained in another span of the same kind."""
    span_window = Window.partitionBy("row").orderBy("kind", "start", desc("end"))
    span_end = struct("kind", "end")
    max_previous_end = F.max(span_end).over(
        span_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return spans.withColumn("is_inside", span_end <= max_previous_end).filter(
        "is_inside IS NOT TRUE"
    )


def _extract_matches(text: Column, kind: int, pattern: str) -> Column:
    """Return each match with its context and the character count `skipped` since the last match."""

    def build_match_structs(gaps: Column) -> Column:
        return transform(
            regexp_extract_all(text, lit(pattern), 0),
            lambda value, index: struct(
                lit(kind).alias("kind"),
                index.alias("at"),
                value.alias("value"),
                length(gaps[index]).alias("skipped"),
                right(gaps[index], lit(_CONTEXT_CHARS)).alias("before"),
                left(gaps[index + 1], lit(_CONTEXT_CHARS)).alias("after"),
            ),
        )

    return bind(split(text, pattern), build_match_structs)


def _extract_mentions(scanned: DataFrame) -> DataFrame:
    """Explode matches into rows with offsets and `patterns`. `is_seed` is null for candidates."""
    start = col("start")
    end = col("end")
    is_seed = col("is_seed")
    doc_window = Window.partitionBy("row")
    offset_window = Window.partitionBy("row", "kind").orderBy("at")
    mentions = (
        scanned.select("row", inline("matches"))
        .repartition("row")
        .withColumn("end", F.sum(col("skipped") + length("value")).over(offset_window))
        .withColumns({"start": end - length("value"), "is_seed": _passes_validation()})
    )
    asc_window = doc_window.orderBy(start)
    desc_window = doc_window.orderBy(start.desc())
    is_covered = (
        (F.max(when(is_seed, end)).over(asc_window) > start)
        | (F.min(when(is_seed, start)).over(desc_window) < end)
        | (F.max(when(~is_seed, end)).over(asc_window) >= end)
    )
    return (
        mentions.withColumn("is_covered", coalesce(is_covered, lit(False)))
        .filter(is_seed.isNotNull() | ~col("is_covered"))
        .select(
            "row",
            "kind",
            "start",
            "end",
            "value",
            "is_seed",
            _context_patterns().alias("patterns"),
        )
    )


def _passes_validation() -> Column:
    value = col("value")
    digits = regexp_replace(value, "[^0-9]", "")
    has_valid_octets = forall(
        split(value, r"\."), lambda octet: octet.try_cast("int") <= 255
    )
    checks = {
        "email": lit(True),
        "ip": coalesce(has_valid_octets, lit(False)),
        "card": when(length(digits).between(16, 19), _passes_luhn(digits)).otherwise(
            False
        ),
        "phone": length(digits).between(8, 15),
    }
    return coalesce(
        *(when(col("kind") == KINDS.index(kind), checks[kind]) for kind in checks)
    )


def _passes_luhn(digits: Column) -> Column:
    def to_checksum_term(digit: Column, index: Column) -> Column:
        doubled = translate(digit, "0123456789", "0246813579")
        return when(index % 2 == 1, doubled).otherwise(digit).try_cast("int")

    terms = transform(split(reverse(digits), ""), to_checksum_term)
    return aggregate(terms, lit(0), lambda acc, term: acc + term) % 10 == 0


def _context_patterns() -> Column:
    """Build a match's context patterns: one or two words before, one after, and one on each side."""

    def get_word(context: str, position: int) -> Column:
        words = regexp_extract_all(lower(context), lit(r"\p{L}+"), 0)
        return try_element_at(words, lit(position))

    second_prev_word = get_word("before", -2)
    prev_word = get_word("before", -1)
    next_word = get_word("after", 1)
    slot = lit(" _ ")
    templates = [
        (prev_word, slot),
        (second_prev_word, lit(" "), prev_word, slot),
        (slot, next_word),
    ]
    templates.append((prev_word, slot, next_word))
    return array_compact(array(*(concat(*template) for template in templates)))


def _bootstrap_confidence(
    mentions: DataFrame, passes: int, min_confidence: float, workspace: Workspace
) -> DataFrame:
    """Return the confidence (`trust`) of each `value` matched by a high-confidence pattern."""
    occurrences = mentions.select(
        explode("patterns").alias("pattern"), "value", "is_seed"
    )
    edges = occurrences.groupBy("pattern", "value").agg(
        F.max("is_seed").alias("is_seed")
    )
    edges = workspace.store(edges, "pattern-graph")
    candidate_edges = edges.filter(col("is_seed").isNull())

    value_confidence = coalesce(col("is_seed").cast(_CONFIDENCE_TYPE), "trust")
    # Smooth with a pseudocount of 1 so a few chance matches cannot give a pattern high confidence.
    pattern_confidence = (F.sum(value_confidence) / (count("*") + 1)).cast(
        _CONFIDENCE_TYPE
    )
    discovered = edges.limit(0).select(
        "value", lit(0).cast(_CONFIDENCE_TYPE).alias("trust")
    )
    for _ in range(passes):
        patterns = join_split(edges, discovered, ["value"], "left").groupBy("pattern")
        patterns = patterns.agg(pattern_confidence.alias("trust")).filter(
            col("trust") >= min_confidence
        )
        matched_values = join_split(candidate_edges, patterns, ["pattern"]).groupBy(
            "value"
        )
        discovered = workspace.store(
            matched_values.agg(F.max("trust").alias("trust")), "discovered"
        )
    return discovered
