"""Streaming tables over typed events, which may arrive duplicated, late or out of order."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    count,
    count_if,
    inline,
    lit,
    nullifzero,
    struct,
    when,
    window,
)
from pyspark.sql.streaming import StreamingQuery

from searchtrail.functions.log_syntax import CARD, OPEN, QUICK
from searchtrail.functions.times import is_late_arrival
from searchtrail.operators.archive import EVENT_KEY, LINK_KEY, union_events
from searchtrail.operators.cards import find_spelling_matches
from searchtrail.operators.skew import join_split
from searchtrail.sources.tables import SCHEMAS
from searchtrail.storage.scratch import cached
from searchtrail.storage.versioned import ChangeId, VersionedTable
from searchtrail.streaming.job import StreamJob, deduplicate_stream

_DOCUMENT_KIND = "document"
_KIND_BY_COUNT_COLUMN = {
    "quick_searches": QUICK,
    "card_searches": CARD,
    "opens": OPEN,
    "documents": _DOCUMENT_KIND,
}


class CardAlerts(StreamJob):
    """Appends one alert per matching pair of card search and watched document."""

    @cached_property
    def _alerts(self) -> VersionedTable:
        return self._table(
            "alerts",
            "session_id bigint, seq int, doc_id string, spelling string, ts timestamp_ntz",
        )

    def start(
        self, cards: DataFrame, watch_terms: DataFrame, forget_after: str | None = None
    ) -> StreamingQuery:
        """Start the query on a stream of card searches. Only matches are kept in state."""
        matches = join_split(
            find_spelling_matches(cards, watch_terms),
            watch_terms.distinct(),
            ["spelling"],
        )
        dedup_keys = [*EVENT_KEY, "doc_id", "spelling"]
        deduplicated = deduplicate_stream(
            matches.select(*dedup_keys, "ts"), dedup_keys, forget_after
        )
        return self._start(deduplicated, cache=True)

    def read(self) -> DataFrame:
        """Return the stored alerts, each with the matching spelling that sorts first."""
        return self._alerts.read()

    def _store(self, batch_df: DataFrame, change_id: ChangeId) -> None:
        # A card search is one input row, so all its matches are in the same micro-batch.
        alerts = batch_df.groupBy(*EVENT_KEY, "doc_id", "ts").agg(
            F.min("spelling").alias("spelling")
        )
        self._alerts.append(alerts, change_id, _compact_files)


class OpenLinker(StreamJob):
    """Appends a link for each quick search and open that share a join key, once both have arrived.

    This is a stream-stream join. Either side may arrive arbitrarily late, so there is no watermark
    and the state store keeps every event on disk. Each micro-batch looks up only its own keys.
    """

    @cached_property
    def _links(self) -> VersionedTable:
        return self._table(
            "links",
            "session_id bigint, search_seq int, open_seq int, doc_id string, position int",
        )

    def start(self, quick_searches: DataFrame, opens: DataFrame) -> StreamingQuery:
        """Start the query on the quick search and open streams."""
        searches = quick_searches.select(
            *LINK_KEY, col("seq").alias("search_seq"), "result_docs"
        )
        searches = searches.dropDuplicates([*LINK_KEY, "search_seq"])
        open_events = opens.select(*LINK_KEY, col("seq").alias("open_seq"), "doc_id")
        open_events = open_events.dropDuplicates([*LINK_KEY, "open_seq"])
        position = nullifzero(array_position("result_docs", col("doc_id"))).cast("int")
        links = open_events.join(searches, list(LINK_KEY)).select(
            "session_id", "search_seq", "open_seq", "doc_id", position.alias("position")
        )
        return self._start(links, cache=True)

    def read(self) -> DataFrame:
        """Return the stored links, each with the document's first position in the results."""
        return self._links.read()

    def _store(self, batch_df: DataFrame, change_id: ChangeId) -> None:
        self._links.append(batch_df, change_id, _compact_files)


class SessionSummaries(StreamJob):
    """Maintains one row of counts and first and last timestamps per session.

    Each open is exploded into an event row and a document row, and all rows are deduplicated.
    This makes the counts additive, so a session's documents never have to be collected into a set.
    Each micro-batch appends one partial aggregate per updated session; these are merged on read.
    """

    @cached_property
    def _summaries(self) -> VersionedTable:
        return self._table(
            "summaries",
            "session_id bigint, quick_searches bigint, card_searches bigint, opens bigint, "
            "documents bigint, first_ts timestamp_ntz, last_ts timestamp_ntz",
        )

    def start(
        self,
        quick_searches: DataFrame,
        cards: DataFrame,
        opens: DataFrame,
        forget_after: str | None = None,
    ) -> StreamingQuery:
        """Start the query on the quick search, card search and open streams."""
        event = struct("kind", col("seq").cast("string").alias("item"))
        document = struct(
            lit(_DOCUMENT_KIND).alias("kind"), col("doc_id").alias("item")
        )
        items = when(col("kind") == OPEN, array(event, document)).otherwise(
            array(event)
        )
        events = union_events(quick_searches, cards, opens)
        exploded = events.select("session_id", "ts", inline(items))
        deduplicated = deduplicate_stream(
            exploded, ["session_id", "kind", "item"], forget_after
        )
        return self._start(deduplicated, cache=True)

    def read(self) -> DataFrame:
        """Return the merged summary for each session."""
        return _merge_summaries(self._summaries.read())

    def _store(self, batch_df: DataFrame, change_id: ChangeId) -> None:
        partial_summaries = batch_df.groupBy("session_id").agg(
            *(
                count_if(col("kind") == kind).alias(name)
                for name, kind in _KIND_BY_COUNT_COLUMN.items()
            ),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
        )
        self._summaries.append(partial_summaries, change_id, _merge_summaries)


def _merge_summaries(changes: DataFrame) -> DataFrame:
    return changes.groupBy("session_id").agg(
        *(F.sum(name).alias(name) for name in _KIND_BY_COUNT_COLUMN),
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
    )


class DocumentWindows(StreamJob):
    """Counts opens per document in one-hour windows that slide every 30 minutes.

    Lateness is based on each row's `loaded_at` rather than a watermark, so the counts don't depend
    on micro-batch boundaries. Undated and late opens are quarantined along with the reason.
    """

    @cached_property
    def _windows(self) -> VersionedTable:
        return self._table(
            "windows", "window_start timestamp_ntz, doc_id string, opens bigint"
        )

    @cached_property
    def _set_aside(self) -> VersionedTable:
        return self._table("set_aside", f"{SCHEMAS['open_events']}, reason string")

    def start(
        self,
        opens: DataFrame,
        late_after_hours: int = 24,
        forget_after: str | None = None,
    ) -> StreamingQuery:
        """Start the query on a stream of opens."""
        is_late = is_late_arrival(col("ts"), col("loaded_at"), late_after_hours)
        reason = when(col("ts").isNull(), "undated").when(is_late, "late")
        deduplicated = deduplicate_stream(opens, list(EVENT_KEY), forget_after)
        return self._start(deduplicated.withColumn("reason", reason), cache=True)

    def read(self) -> DataFrame:
        """Return the stored counts as `window_start, doc_id, opens`."""
        return _merge_window_counts(self._windows.read())

    def read_set_aside(self) -> DataFrame:
        """Return the quarantined opens, each with the `reason` it was excluded from the counts."""
        return self._set_aside.read()

    def _store(self, batch_df: DataFrame, change_id: ChangeId) -> None:
        counts = (
            batch_df.filter(col("reason").isNull())
            .groupBy(window("ts", "1 hour", "30 minutes"), "doc_id")
            .agg(count("*").alias("opens"))
            .select(col("window.start").alias("window_start"), "doc_id", "opens")
        )
        self._windows.append(counts, change_id, _merge_window_counts)
        self._set_aside.append(
            batch_df.filter(col("reason").isNotNull()), change_id, _compact_files
        )


def _merge_window_counts(changes: DataFrame) -> DataFrame:
    return changes.groupBy("window_start", "doc_id").agg(F.sum("opens").alias("opens"))


def _compact_files(rows: DataFrame) -> DataFrame:
    """Return `rows` unchanged. Spark coalesces small files on read, so a rewrite compacts them."""
    return rows
