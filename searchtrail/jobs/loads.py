"""Full loads: each parses the sessions once and overwrites its tables in the output folder."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit

from searchtrail.operators import event_tables
from searchtrail.operators.log_audits import find_malformed_lines
from searchtrail.operators.nesting import assemble_sessions
from searchtrail.operators.parsing import extract_log_blocks
from searchtrail.sources.logs import SESSION_KEY
from searchtrail.storage.outputs import write_table, write_tables
from searchtrail.storage.scratch import materialize

EVENT_TABLES = {
    "session_starts": event_tables.session_starts,
    "quick_searches": event_tables.quick_searches,
    "card_searches": event_tables.card_searches,
    "card_params": event_tables.card_params,
    "search_results": event_tables.search_results,
    "doc_opens": event_tables.doc_opens,
}


def load_nested_sessions(sessions: DataFrame, output: str) -> DataFrame:
    """Write the nested session table to `output/sessions` and return it."""
    return write_table(assemble_sessions(sessions), output, "sessions")


def load_event_tables(sessions: DataFrame, output: str) -> dict[str, DataFrame]:
    """Write the `EVENT_TABLES`, partitioned by session start date, and return them.

    The blocks are shuffled by date once, with skewed dates split across several tasks. All six
    tables derive from that materialized copy, with no further shuffle and few files per partition.
    """
    blocks = extract_log_blocks(sessions.select(*SESSION_KEY, "text"))
    dated_blocks = blocks.withColumn("session_date", col("start_ts").cast("date"))
    by_day = dated_blocks.hint("rebalance", "session_date").sortWithinPartitions(
        "session_date", "kind"
    )
    by_day = materialize(by_day, "blocks")
    keys = (*SESSION_KEY, "session_date")
    tables = {
        name: build_table(by_day, keys) for name, build_table in EVENT_TABLES.items()
    }
    return write_tables(tables, output, partition_by="session_date")


def load_manifest(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the row count per table and session date."""
    tagged_tables = (
        table.select(lit(name).alias("table_name"), "session_date")
        for name, table in tables.items()
    )
    unioned = reduce(DataFrame.unionByName, tagged_tables)
    return unioned.groupBy("table_name", "session_date").agg(
        count("*").alias("row_count")
    )


def quarantine_bad_lines(sessions: DataFrame, output: str) -> DataFrame:
    """Write malformed lines to `output/quarantine`, partitioned by error code."""
    malformed_lines = find_malformed_lines(sessions).hint("rebalance", "code")
    return write_table(malformed_lines, output, "quarantine", partition_by="code")
