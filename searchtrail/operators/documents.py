"""Document metrics: popularity, trends, open rates and dwell times."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    get,
    grouping_id,
    lit,
    try_divide,
    unix_date,
)

from searchtrail.functions.arrays import nullify_duplicates
from searchtrail.functions.log_syntax import OPEN
from searchtrail.functions.text import extract_collection
from searchtrail.functions.times import truncate_to_month, seconds_between
from searchtrail.operators.archive import (
    union_events,
    deduplicate_events,
    explode_results,
)
from searchtrail.operators.links import with_open_dates
from searchtrail.operators.ordering import (
    pair_consecutive_rows,
    histogram_median,
    top_n_per_group,
    with_cumulative_counts,
)

# The grains of the roll-up, in the order of Spark's grouping ids for (month, collection).
_GRAINS = ("month_collection", "month", "collection", "total")


def top_documents_per_day(daily_opens: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the most opened documents per non-null date, with their share of that day's opens."""
    dated = daily_opens.filter(col("open_date").isNotNull())
    totals = dated.groupBy("open_date").agg(F.sum("opens").alias("day_opens"))
    share = col("opens") / col("day_opens")
    return (
        top_n_per_group(dated, ["open_date"], [desc("opens"), "doc_id"], top_n)
        .join(totals, "open_date")
        .select("open_date", "place", "doc_id", "opens", share.alias("day_share"))
    )


def build_collection_rollup(headers: DataFrame, opens: DataFrame) -> DataFrame:
    """Count opens, distinct documents and distinct sessions by month and collection, with subtotals.

    Opens are pre-aggregated to one row per document and one per session in each group before the
    cube expands them.
    """
    dimensions = ["open_month", "collection"]
    month = truncate_to_month(col("ts")).alias("open_month")
    cube = (
        deduplicate_events(with_open_dates(opens, headers), month, "doc_id")
        .withColumn("collection", extract_collection(col("doc_id")))
        .selectExpr(
            *dimensions,
            "stack(2, doc_id, null, null, session_id) AS (doc_id, session_id)",
        )
        .groupBy(*dimensions, "doc_id", "session_id")
        .agg(count("doc_id").alias("opens"))
        .cube(*dimensions)
        .agg(
            get(lit(list(_GRAINS)), grouping_id().cast("int")).alias("grain"),
            F.sum("opens").alias("opens"),
            count_distinct("doc_id").alias("documents"),
            count_distinct("session_id").alias("sessions"),
        )
    )
    # A cube over empty input has no grand total row, so union in a row of zeros.
    metrics = ("opens", "documents", "sessions")
    zero_totals = opens.sparkSession.range(1).select(
        lit(_GRAINS[-1]).alias("grain"), *(col("id").alias(name) for name in metrics)
    )
    return (
        cube.unionByName(zero_totals, allowMissingColumns=True)
        .groupBy("grain", *dimensions)
        .agg(*(F.sum(name).alias(name) for name in metrics))
    )


def trending_documents(
    headers: DataFrame,
    opens: DataFrame,
    lookback_days: int = 7,
    min_opens: int = 5,
    min_lift: int = 3,
) -> DataFrame:
    """Find days on which a document's opens reached `min_lift` times its trailing daily average."""
    daily_opens = (
        deduplicate_events(with_open_dates(opens, headers), "open_date", "doc_id")
        .filter(col("open_date").isNotNull())
        .groupBy("doc_id", "open_date")
        .agg(count("*").alias("opens"))
    )
    # The window holds one row per day, regardless of the document's popularity.
    lookback_window = (
        Window.partitionBy("doc_id")
        .orderBy(unix_date("open_date"))
        .rangeBetween(-lookback_days, -1)
    )
    current_opens = col("opens")
    prior_opens = col("prior_opens")
    return (
        daily_opens.withColumn(
            "prior_opens", coalesce(F.sum(current_opens).over(lookback_window), lit(0))
        )
        .filter(
            (current_opens >= min_opens)
            & (lookback_days * current_opens >= min_lift * prior_opens)
        )
        .withColumn("lift", try_divide(lookback_days * current_opens, prior_opens))
    )


def compute_open_rates(quick: DataFrame, opens: DataFrame) -> DataFrame:
    """Compute each document's open rate and mean position in quick-search results."""
    searches = quick.withColumn("result_docs", nullify_duplicates(col("result_docs")))
    impressions = explode_results(searches, opens).filter(col("doc_id").isNotNull())
    return impressions.groupBy("doc_id").agg(
        count("*").alias("shown"),
        count_if("opened").alias("opened"),
        (count_if("opened") / count("*")).alias("open_rate"),
        avg("position").alias("mean_position"),
    )


def compute_dwell_times(
    quick: DataFrame,
    cards: DataFrame,
    opens: DataFrame,
    short_dwell_s: int = 30,
    max_dwell_s: int = 1800,
) -> DataFrame:
    """Summarize each document's dwell time: the seconds from an open to the session's next event.

    A gap above `max_dwell_s` means that the user left and is excluded. The median is exact and
    comes from a per-second histogram, so a popular document needs no more memory than any other.
    """
    events = union_events(quick, cards, opens)
    event_pairs = pair_consecutive_rows(
        events, "session_id", "seq", "kind", "ts", "doc_id"
    )
    dwell = col("dwell")
    histogram = (
        event_pairs.filter(col("this.kind") == OPEN)
        .select(
            "this.doc_id",
            seconds_between(col("this.ts"), col("next.ts")).alias("dwell"),
        )
        .filter(dwell.between(0, max_dwell_s))
        .groupBy("doc_id", dwell)
        .count()
    )

    def weighted_sum(value: Column) -> Column:
        return F.sum(value * col("count"))

    return (
        with_cumulative_counts(histogram, ["doc_id"], "dwell", "count")
        .groupBy("doc_id")
        .agg(
            F.sum("count").alias("measured"),
            weighted_sum((dwell < short_dwell_s).cast("int")).alias("short_reads"),
            (weighted_sum(dwell) / F.sum("count")).alias("mean_dwell_s"),
            histogram_median("dwell").alias("median_dwell_s"),
        )
    )
