"""Removing lines that repeat an earlier line of the corpus, exactly or within a few word edits.

Two lines are one edit apart exactly if deleting at most one word from each, in the same place,
makes them equal. So each line's deletion variants are hashed, and equal hashes are joined. A
variant keeps the place of its deletion. All lines that share one are then within the bound of each
other, and comparing each with the earliest is enough: no bucket is ever expanded into pairs.

A long line has many variants and hardly any has a partner. They are therefore reached from coarse
to fine: a whole stretch of the line is deleted first, and only if another line agrees on all that
remains is the stretch narrowed down. That skips no variant that has a partner.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_join,
    array_position,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    decode,
    explode,
    flatten,
    greatest,
    levenshtein,
    lit,
    lpad,
    nullif,
    posexplode_outer,
    regexp_extract_all,
    sequence,
    shiftright,
    split,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
)

from searchtrail.functions.arrays import bind
from searchtrail.llm.columns import WORD
from searchtrail.llm.joins import semi_join_by_hash
from searchtrail.operators.skew import join_split
from searchtrail.storage.scratch import Workspace, materialize, eager_shuffle_cleanup

# Thai, Lao, Tibetan, Burmese, Khmer, Chinese and Japanese put no spaces between words. Each of
# their characters counts as a word, or a whole paragraph would pass for a short line.
_UNSPACED_SCRIPT_RANGES = r"฀-႟ក-៿　-鿿\x{20000}-\x{3FFFF}"
_WORD = rf"[^\s{_UNSPACED_SCRIPT_RANGES}]+|\S"

# A stretch is narrowed to one of this many parts at a time, until it has this many words.
_NUM_SEGMENTS = 16
_SHORT_SPAN_WORDS = 32

_MAX_ID = 2**63 - 1
_FINGERPRINT_COLUMNS = ["hash", "check"]


def dedup_lines(
    docs: DataFrame, max_edits: int = 1, keep_emptied: bool = True, min_words: int = 5
) -> DataFrame:
    """The rows with all their columns, and `text` without its `repeated_lines`.

    A document that loses all its words is left out unless `keep_emptied` is set. Null texts stay
    null, and a text that loses nothing is unchanged.
    """
    with Workspace() as work, eager_shuffle_cleanup(docs.sparkSession):
        places = _find_duplicate_positions(docs, max_edits, min_words, work)
        lost = places.groupBy("place.document").agg(
            collect_set("place.line_no").alias("lost")
        )
        lost = materialize(lost, "lost-lines")

    def remaining(lines: Column) -> Column:
        numbers = array_except(sequence(lit(0), F.size(lines) - 1), "lost")
        return array_join(transform(numbers, lambda number: lines[number]), "\n")

    is_whole = col("lost").isNull()
    text = col("row.text")
    shortened = when(is_whole, text).otherwise(bind(split(text, "\n"), remaining))
    rows = docs.select(_document_key(), struct("*").alias("row")).join(
        lost, "document", "left"
    )
    # As a generator's output the new text is built once, and not again for the filter.
    rows = rows.withColumn("text", explode(array(shortened)))
    if not keep_emptied:
        rows = rows.filter(is_whole | col("text").rlike(WORD))
    return rows.select(col("row").withField("text", col("text")).alias("row")).select(
        "row.*"
    )


def find_duplicate_lines(
    docs: DataFrame, max_edits: int = 1, min_words: int = 5
) -> DataFrame:
    """`doc_id, line_no` of every line that is within `max_edits` of some earlier line.

    An edit inserts, deletes or replaces one word. ASCII white space only separates words, and in
    scripts without spaces each character is one. A line of fewer than `min_words` words has
    neighbours by chance, so it repeats only a line with the very same words.

    Lines end at LF and count from 0. Earlier means a smaller id, then a smaller line number, and it
    doesn't matter whether the earlier line is a repeat itself. With one edit the work is linear in
    lines of any length. With more, a line of n words has about (2n) ** max_edits variants, which
    suits only short lines.

    Blank lines never repeat, and null and empty texts have no lines. Null ids come last, and texts
    under one id are ordered by their hash. Rows with the same id and text are one document, so they
    don't repeat each other. No rows give no rows.
    """
    with Workspace() as work, eager_shuffle_cleanup(docs.sparkSession):
        places = _find_duplicate_positions(docs, max_edits, min_words, work).distinct()
        doc_id = nullif("place.document.doc_id", lit(_MAX_ID)).alias("doc_id")
        return materialize(places.select(doc_id, "place.line_no"), "repeated-lines")


def _document_key() -> Column:
    doc_id = coalesce(col("doc_id").cast("long"), lit(_MAX_ID))
    return struct(doc_id.alias("doc_id"), xxhash64("text").alias("version")).alias(
        "document"
    )


def _explode_lines(docs: DataFrame) -> DataFrame:
    """Every `line` that isn't blank, with its `place` and a hash of its `spelling`."""
    numbered = posexplode_outer(split("text", "\n")).alias("line_no", "line")
    lines = docs.select(_document_key(), "text").select("document", numbered)
    return lines.filter(col("line").rlike(WORD)).select(
        struct("document", "line_no").alias("place"),
        "line",
        xxhash64("line").alias("spelling"),
    )


def _find_duplicate_positions(
    docs: DataFrame, max_edits: int, min_words: int, work: Workspace
) -> DataFrame:
    """The places of exact repeats, and the first place of each line with an earlier neighbour."""
    if max_edits < 0:
        raise ValueError("max_edits must not be negative")
    lines = _explode_lines(docs)
    words = regexp_extract_all("line", lit(_WORD), 0)
    # A line that is too short to be a near repeat may still be the original of a longer one.
    may_pair = F.size("words") >= min_words - max_edits
    seen = lines.withColumn("words", words).select(
        "place",
        "spelling",
        xxhash64("words").alias("hash"),
        xxhash64(lit(1), "words").alias("check"),
        when(may_pair, _hash_line_halves()).alias("halves"),
    )
    seen = work.store(seen, "lines")
    counted = seen.groupBy(*_FINGERPRINT_COLUMNS).agg(
        F.min("place").alias("first"), F.count("*").alias("n")
    )
    copies = join_split(seen, counted.filter("n > 1"), _FINGERPRINT_COLUMNS)
    copies = copies.filter(col("place") > col("first")).select("place")
    if max_edits == 0:
        return copies

    if max_edits == 1:
        halves = seen.select(
            col("spelling").alias("hash"), explode("halves").alias("key")
        )
        suspects = _filter_shared_keys(halves).select("hash")
    else:
        suspects = seen.filter(col("halves").isNotNull()).select("spelling")
    lines = semi_join_by_hash(
        lines, col("spelling"), work.store(suspects.distinct(), "suspects")
    )
    firsts = lines.groupBy(concat_ws(" ", words).alias("line")).agg(
        F.min("place").alias("place")
    )
    firsts = work.store(firsts.withColumn("hash", xxhash64("line")), "distinct-lines")

    zero = lit(0)
    whole = {
        "key": zero.cast("long"),
        "head": zero,
        "tail": zero,
        "stretch": split("line", " "),
    }
    variants = firsts.withColumns(whole).drop("line")
    while (
        max_edits == 1
        and not variants.filter(F.size("stretch") > _SHORT_SPAN_WORDS).isEmpty()
    ):
        variants = work.store(
            _filter_shared_keys(_split_deleted_span(variants)), "stretches"
        )
    for _ in range(max_edits):
        variants = _generate_deletion_variants(variants)
    return copies.union(
        _verify_candidate_pairs(
            _find_earliest_candidates(variants), firsts, max_edits, min_words
        )
    )


def _first_words(words: str, count: Column) -> Column:
    return F.slice(words, 1, count)


def _last_words(words: str, count: Column) -> Column:
    return F.slice(words, F.size(words) - count + 1, count)


def _middle_words(words: str, head: Column, tail: Column) -> Column:
    return F.slice(words, head + 1, greatest(F.size(words) - head - tail, lit(0)))


def _hash_line_halves() -> Column:
    """Hashes of a line's two ends, each half of its `words`. One edit leaves one of them intact.

    The ends are measured for the line's own length and for one less, to meet a shorter neighbour.
    """
    size, ends = F.size("words"), []
    for width in ((n / 2).cast("int") for n in (size, size - 1)):
        ends += [
            xxhash64(_first_words("words", width)),
            xxhash64(width, _last_words("words", width)),
        ]
    return array_distinct(array(*ends))


def _filter_shared_keys(variants: DataFrame) -> DataFrame:
    """The variants whose `key` another line has too."""
    keys = variants.groupBy("key").agg(
        (F.min("hash") != F.max("hash")).alias("is_shared")
    )
    return join_split(variants, keys.filter("is_shared"), ["key"], "left_semi")


def _split_deleted_span(variants: DataFrame) -> DataFrame:
    """Each way to keep all but one part of the deleted `stretch`.

    `head` and `tail` count the line's words around the stretch, and `key` hashes them.
    """
    size = col("size")
    width = col("width")
    part = col("part")
    widths = (
        when(n >= _SHORT_SPAN_WORDS, (n / _NUM_SEGMENTS).cast("int")).otherwise(0)
        for n in (size, size - 1)
    )
    last_part = when(width > 0, _NUM_SEGMENTS - 1).otherwise(0)
    before = part * width
    after = (_NUM_SEGMENTS - 1 - part) * width
    kept = (_first_words("stretch", before), _last_words("stretch", after))
    return (
        variants.withColumn("size", F.size("stretch"))
        .withColumn("width", explode(array_distinct(array(*widths))))
        .withColumn("part", explode(sequence(lit(0), last_part)))
        .select(
            "place",
            "hash",
            xxhash64("key", before, *kept).alias("key"),
            (col("head") + before).alias("head"),
            (col("tail") + after).alias("tail"),
            _middle_words("stretch", before, after).alias("stretch"),
        )
    )


def _generate_deletion_variants(variants: DataFrame) -> DataFrame:
    """Each way to delete one word or none, with LF, which no line holds, marking the place."""
    step, size = col("step"), F.size("stretch")
    before = shiftright(step, 1)
    after = size - shiftright(step + 1, 1)
    marked = concat(
        _first_words("stretch", before), array(lit("\n")), _last_words("stretch", after)
    )
    steps = explode(sequence(lit(0), 2 * size))
    return variants.withColumn("step", steps).withColumn("stretch", marked).drop("step")


def _find_earliest_candidates(variants: DataFrame) -> DataFrame:
    """Each line's `place` with that of the `earlier` line that first had one of its variants."""
    keyed = variants.select(
        xxhash64("key", "stretch").alias("key"), "place", "head", "tail"
    )
    firsts = keyed.groupBy("key").agg(
        F.min("place").alias("earlier"), F.count("*").alias("n")
    )
    pairs = join_split(keyed, firsts.filter("n > 1"), ["key"])
    return pairs.filter(col("place") > col("earlier")).drop("key", "n").distinct()


def _verify_candidate_pairs(
    pairs: DataFrame, firsts: DataFrame, max_edits: int, min_words: int
) -> DataFrame:
    """The places of the pairs whose line is long enough and within the edit distance in words."""
    lines = firsts.select("place", "line")
    head = col("head")
    tail = col("tail")
    both = join_split(
        pairs, lines.filter(F.size(split("line", " ")) >= min_words), ["place"]
    )
    both = join_split(both, lines.toDF("earlier", "other"), ["earlier"])
    both = both.withColumns({line: split(line, " ") for line in ("line", "other")})

    def ends(line: str) -> Column:
        return concat(_first_words(line, head), _last_words(line, tail))

    middles = array(
        _middle_words("line", head, tail), _middle_words("other", head, tail)
    )
    is_close = bind(middles, lambda pair: _is_within_edit_distance(pair, max_edits))
    return both.filter((ends("line") == ends("other")) & is_close).select("place")


def _is_within_edit_distance(pair: Column, max_edits: int) -> Column:
    """Whether two lists of words are that close. `levenshtein` gets one code point per word."""

    def code_point(word: Column) -> Column:
        number = 0x10000 + array_position(flatten(pair), word)
        return decode(unhex(lpad(F.hex(number), 8, "0")), "UTF-32")

    one, other = (array_join(transform(pair[side], code_point), "") for side in (0, 1))
    return levenshtein(one, other, max_edits) >= 0
