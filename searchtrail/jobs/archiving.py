"""Convert raw logs to the archive schema so that all archive queries can run on them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from searchtrail.functions import log_syntax as syntax
from searchtrail.functions.log_syntax import CARD, OPEN, QUICK, START
from searchtrail.operators.ordering import with_global_row_number
from searchtrail.operators.parsing import parse_valid_events, extract_log_blocks
from searchtrail.sources.logs import SESSION_KEY
from searchtrail.sources.tables import Tables
from searchtrail.storage.outputs import write_tables
from searchtrail.storage.scratch import materialize


def archive_logs(sessions: DataFrame, output: str) -> Tables:
    """Write the session headers and the three event tables to a folder that `Tables` can read.

    As in the archive, timestamps are stored as logged and events are not linked. Sessions get
    unique sequential ids from 1, ordered by file and position within it. `session_sources` maps
    each id to its source file.
    """
    sessions_with_ids = with_global_row_number(
        sessions.drop("folder"), SESSION_KEY, "session_id"
    )
    blocks = materialize(extract_log_blocks(sessions_with_ids), "blocks")
    block = col("block")
    headers = blocks.filter(col("kind") == START)
    results = syntax.results(block).alias("result_docs")

    def build_event_table(kind: str, *columns: Column) -> DataFrame:
        ts = col("logged_ts").alias("ts")
        loaded_at = col("landed_at").alias("loaded_at")
        valid_events = parse_valid_events(blocks, kind)
        return valid_events.select(
            "session_id", "seq", ts, "search_id", *columns, loaded_at
        )

    tables = {
        "session_sources": headers.select("session_id", *SESSION_KEY),
        "session_heads": headers.select("session_id", "start_ts"),
        "quick_events": build_event_table(
            QUICK, syntax.query(block).alias("query_text"), results
        ),
        "card_events": build_event_table(
            CARD, syntax.card_params(block).alias("params"), results
        ),
        "open_events": build_event_table(OPEN, col("doc_id")),
    }
    write_tables({f"{name}.parquet": df for name, df in tables.items()}, output)
    return Tables(sessions.sparkSession, output)
