"""Tests for log parsing rules and edge cases. The malformed lines are synthetic."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql.functions import col, explode, inline, lit

from searchtrail.functions import log_syntax as syntax
from searchtrail.functions.card_target import CardTarget
from searchtrail.operators import event_tables, parsing, reports
from searchtrail.operators.nesting import (
    NESTED_COLUMNS,
    assemble_sessions,
    explode_searches_with_opens,
    summarize_sessions,
)
from searchtrail.session import scoped_settings
from searchtrail.sources.logs import SESSION_KEY, split_sessions
from searchtrail.sources.tables import Tables
from searchtrail.storage.scratch import materialize
from tests import example
from tests.support import log_file_row, collect_sorted_rows, write_tables

T = "01.03.2021_10:00:00"
START = "01.03.2021_09:00:00"
CARD = f"CARD_SEARCH_START {T}"
END = "CARD_SEARCH_END"

# Each case gives the lines after a valid header and the expected output: quick searches as (id,
# query, results), cards as (id, params, terminated), opens as (id, document, hour), and error codes.
CASES = {
    "event after the end line": (
        [f"SESSION_END {T}", f"DOC_OPEN {T} 1 A_1"],
        {"opens": [("1", "A_1", 10)]},
    ),
    "keywords are prefixes": (["QSA_1 A_2"], {"errors": [syntax.QUICK_TRUNCATED]}),
    "keywords are case-sensitive": (["qs {a}", "doc_open 1 A_1"], {}),
    "id without results": ([f"QS {T} {{a}}", "5"], {"quick": [("5", "a", [])]}),
    "any line is a result line": (
        ["QS {a}", "hello you"],
        {"quick": [("hello", "a", ["you"])]},
    ),
    "unknown event is no result line": (
        ["QS {a}", "DOC_PRINT 1"],
        {"quick": [("NO_ID", "a", [])], "errors": [syntax.QUICK_NO_RESULTS]},
    ),
    "bad search times keep the search": (
        ["QS bad {a}", "1", "CARD_SEARCH_START bad", END],
        {
            "quick": [("1", "a", [])],
            "cards": [("NO_ID", {}, True)],
            "errors": [syntax.QUICK_BAD_TIME, syntax.CARD_BAD_TIME],
        },
    ),
    "query runs to the last brace": (
        ["QS { a{b}c}", "1", "QS {}", "2"],
        {"quick": [("1", " a{b}c", []), ("2", "", [])]},
    ),
    "lost brace raises nothing else": (
        ["QS bad {cut", "1 A_1}", f"DOC_OPEN {T} 1 A_1"],
        {"opens": [("1", "A_1", 10)], "errors": [syntax.QUICK_TRUNCATED]},
    ),
    "braces in the wrong order": (["QS } {"], {"errors": [syntax.QUICK_TRUNCATED]}),
    "card closed by the next card": (
        [CARD, "$0 A", f"DOC_OPEN {T} 1 A_1", CARD, "$0 B", END, "2 B_1"],
        {"cards": [("2", {"$0": ["A", "B"]}, True)]},
    ),
    "card never closed": (
        [CARD, "$0 A", "QS {a}", "1 A_1"],
        {"cards": [("NO_ID", {"$0": ["A"]}, False)]},
    ),
    "card fields": (
        [CARD, "$0", "$1 b  a", "$2\tx", "$1 a", "$1 b  a", END],
        {"cards": [("NO_ID", {"$1": ["b  a", "a", "b  a"], "$2": ["x"]}, True)]},
    ),
    "field after the end line": ([CARD, END, "$0 A"], {"cards": [("$0", {}, True)]}),
    "extra open tokens": ([f"DOC_OPEN {T} 1 A_1 extra"], {"opens": [("1", "A_1", 10)]}),
    "malformed opens": (
        ["DOC_OPEN bad 1 A_1", "DOC_OPEN 1.03.2021_10:00:00 1 A_1", "DOC_OPEN 1"],
        {"errors": [syntax.OPEN_BAD_TIME, syntax.OPEN_BAD_TIME, syntax.OPEN_TRUNCATED]},
    ),
    "three tokens always lack the time": (
        [f"DOC_OPEN {T} 1"],
        {"opens": [(T, "1", 9)]},
    ),
    "padding and no-break spaces": (
        ["", "\x00\t DOC_OPEN 1\xa02 A_1 \r"],
        {"opens": [("1\xa02", "A_1", 9)]},
    ),
}

# (timestamp string, expected value, whether it is valid in the strict format for headers and opens)
TIMES = [
    ("01.03.2021_10:00:00", "2021-03-01 10:00:00", True),
    ("10.03.2024_02:30:00", "2024-03-10 02:30:00", True),
    ("31.04.2021_10:00:00", "2021-04-30 10:00:00", True),
    ("31.02.2024_24:00:00", "2024-03-01 00:00:00", True),
    ("1.03.2021_10:00:00", "2021-03-01 10:00:00", False),
    ("Mon,_1_Mar_2021_01:00:00_+0300", "2021-03-01 01:00:00", False),
    ("Fri,_31_Apr_2021_24:00:00_-1800", "2021-05-01 00:00:00", False),
    ("Tue,_1_Mar_2021_01:00:00_+0300", None, False),
    ("Mon,_1_Mar_2021_01:00:00_+03:00", None, False),
    ("Mon,_1_Mar_2021_01:00:00_+1801", None, False),
    ("001.03.2021_10:00:00", None, False),
    ("32.03.2021_10:00:00", None, False),
    ("01.03.0000_10:00:00", None, False),
    ("01.03.2021_10:00:60", None, False),
    ("01.03.2021_24:00:01", None, False),
    ("", None, False),
]


@pytest.fixture(scope="module")
def sessions_of(spark, tmp_path_factory):
    def read_sessions(*texts):
        files = [log_file_row(file_id, text) for file_id, text in enumerate(texts)]
        data_dir = write_tables(tmp_path_factory.mktemp("logs"), log_files=files)
        return split_sessions(Tables(spark, data_dir).log_files).select(
            *SESSION_KEY, "text"
        )

    return read_sessions


def session(*lines: str) -> str:
    return "\n".join([f"SESSION_START {START}", *lines])


@pytest.fixture(scope="module")
def parsed_cases(sessions_of):
    nested_df = assemble_sessions(
        sessions_of(*(session(*lines) for lines, _ in CASES.values()))
    )
    return dict(zip(CASES, sorted(nested_df.collect(), key=lambda row: row.file_id)))


@pytest.mark.parametrize("name", CASES)
def test_parses_edge_case(parsed_cases, name):
    row = parsed_cases[name]
    actual = {
        "quick": [
            (search.search_id, search.query, search.results)
            for search in row.quick_searches
        ],
        "cards": [
            (search.search_id, search.params, search.terminated)
            for search in row.card_searches
        ],
        "opens": [
            (doc_open.search_id, doc_open.doc_id, doc_open.ts.hour)
            for doc_open in row.doc_opens
        ],
        "errors": [error.code for error in row.errors],
    }
    assert {kind: items for kind, items in actual.items() if items} == CASES[name][1]


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Pacific/Kiritimati"])
@pytest.mark.parametrize("lenient", [True, False])
def test_normalizes_timestamps(spark, zone, lenient):
    with scoped_settings(spark, {"spark.sql.session.timeZone": zone}):
        raw_df = spark.range(1).select(
            explode(lit([row[0] for row in TIMES])).alias("text")
        )
        parsed_df = parsing.normalize_times(raw_df, "text", lenient)
        actual = parsed_df.select(col("ts").cast("string"), "ts_status").collect()
    for (text, expected_ts, is_strict_format), (ts, status) in zip(
        TIMES, actual, strict=True
    ):
        assert ts == (expected_ts if is_strict_format or lenient else None), text
        assert status == ("ok" if ts else "invalid" if text else "missing"), text


def test_splits_sessions_on_inline_markers_and_drops_blank_segments(sessions_of):
    files = [
        "",
        " SESSION_START\x00\nSESSION_START",
        b"junk\x98SESSION_START {a SESSION_START b}",
    ]
    assert collect_sorted_rows(sessions_of(*files)) == [
        (2, 1, "junk�"),
        (2, 2, " {a "),
        (2, 3, " b}"),
    ]


def test_event_on_first_line_is_parsed_and_reported_as_invalid_header(sessions_of):
    sessions_df = sessions_of("SESSION_START\nQS {a}\n1 A_1\nDOC_OPEN 1 A_1")
    assert collect_sorted_rows(reports.daily_opens(sessions_df)) == [(None, "A_1", 1)]
    errors_df = reports.parse_error_report(sessions_df).filter("errors > 0")
    assert collect_sorted_rows(errors_df) == [
        (syntax.SESSION_BAD_TIME, 1),
        ("total", 1),
    ]


def test_opens_link_to_all_searches_with_same_id_regardless_of_order_or_results(
    sessions_of,
):
    sessions_df = sessions_of(
        session("DOC_OPEN 1 B_2", "QS {a}", "1 A_1", "QS {b}", "1", CARD, END, "1"),
        session("QS {a}", "DOC_OPEN NO_ID C_3", "DOC_OPEN 1 D_4"),
    )
    assert collect_sorted_rows(reports.daily_opens(sessions_df), "doc_id", "opens") == [
        ("B_2", 2),
        ("C_3", 1),
    ]
    summary_df = summarize_sessions(assemble_sessions(sessions_df))
    assert collect_sorted_rows(
        summary_df, "quick_links", "card_links", "orphan_opens"
    ) == [(1, 0, 1), (2, 1, 0)]


def test_card_search_is_counted_once_per_field_and_spelling(sessions_of):
    matching_lines = [f"{field} ACC_45616 АСС_45616" for field in ("$0", "$134")] * 2
    non_matching_lines = [
        "$7 ACC_45616",
        "$00 ACC_45616",
        "$0 acc_45616",
        "$0 AСС_45616",
        "$0 ACCx45616",
    ]
    sessions_df = sessions_of(
        session(
            CARD,
            *matching_lines,
            END,
            CARD,
            *non_matching_lines,
            END,
            "1 ACC_45616",
            CARD,
            "$0 ACC_456160",
        )
    )
    assert collect_sorted_rows(reports.card_match_report(sessions_df)) == [
        ("$0", "cyrillic", 1),
        ("$0", "latin", 2),
        ("$134", "cyrillic", 1),
        ("$134", "latin", 1),
        ("total", "total", 5),
    ]
    custom_target = CardTarget(["$7", "$0"], {"lower": "acc_"})
    assert collect_sorted_rows(
        reports.count_card_matches(sessions_df, custom_target)
    ) == [("$0", "lower", 1)]


def test_example_log_produces_expected_reports(sessions_of):
    actual = reports.build_all_reports(
        sessions_of(example.LOG.replace("\n", "\r\n\t\n"))
    )
    assert collect_sorted_rows(actual.session_count) == [(2,)]
    assert collect_sorted_rows(actual.daily_opens) == example.EXPECTED_DAILY_OPENS
    assert collect_sorted_rows(actual.card_matches) == example.EXPECTED_CARD_MATCHES
    zero_counts = dict.fromkeys(syntax.ERROR_CODES, 0)
    assert (
        dict(collect_sorted_rows(actual.parse_errors))
        == zero_counts | example.EXPECTED_ERRORS
    )


@pytest.mark.parametrize("name", ["quick_searches", "card_searches", "doc_opens"])
def test_nested_and_flat_tables_match(spark, messy_data, name):
    sessions_df = split_sessions(Tables(spark, messy_data).log_files)
    flat_df = getattr(event_tables, name)(parsing.extract_log_blocks(sessions_df))
    unnested_df = assemble_sessions(sessions_df).select(*SESSION_KEY, inline(name))
    assert collect_sorted_rows(unnested_df, *flat_df.columns) == collect_sorted_rows(
        flat_df
    )


def test_nested_sessions_match_declared_schema(spark, sessions_of):
    nested_df = assemble_sessions(sessions_of().select("text"))
    assert nested_df.dtypes == spark.createDataFrame([], NESTED_COLUMNS).dtypes


def test_handles_very_large_session(sessions_of):
    size = 30_000
    searches = [f"QS {{q}}\n{i} A_1\nDOC_OPEN {i} A_1" for i in range(size)]
    fields = [f"${i % 1000} v" for i in range(size)]
    sessions_df = sessions_of(session(*searches, CARD, *fields, " " * 10**6 + "x"))
    assert collect_sorted_rows(reports.daily_opens(sessions_df)) == [
        (dt.date(2021, 3, 1), "A_1", size)
    ]
    assert collect_sorted_rows(
        summarize_sessions(assemble_sessions(sessions_df)), "quick_links"
    ) == [(size,)]
    assert (
        event_tables.card_params(parsing.extract_log_blocks(sessions_df)).count()
        == size
    )


def test_searches_with_shared_id_do_not_duplicate_opens(sessions_of):
    sessions_df = sessions_of(
        session(*["QS {q}"] * 40_000, *["DOC_OPEN NO_ID A_1"] * 40_000)
    )
    nested_df = materialize(assemble_sessions(sessions_df), "nested")
    assert collect_sorted_rows(summarize_sessions(nested_df), "quick_links") == [
        (1_600_000_000,)
    ]


def test_exploded_searches_include_matching_opens(sessions_of):
    opens = [
        f"DOC_OPEN {link}" for link in ("7 C_1", "007 B_1", "7 A_1", "9 D_1", "0 E_1")
    ]
    searches = [
        "QS {a}",
        "7",
        "QS {b}",
        "007",
        "QS {c}",
        "8",
        "QS {d}",
        "7",
        CARD,
        END,
        "9",
    ]
    nested_df = materialize(
        assemble_sessions(sessions_of(session(*opens, *searches))), "nested"
    )
    assert collect_sorted_rows(
        explode_searches_with_opens(nested_df), "query", "doc_opens.doc_id"
    ) == [
        ("a", ["C_1", "A_1"]),
        ("b", ["B_1"]),
        ("c", []),
        ("d", ["C_1", "A_1"]),
    ]
    assert collect_sorted_rows(
        explode_searches_with_opens(nested_df, "card_searches"), "doc_opens.doc_id"
    ) == [(["D_1"],)]
