"""Test archive queries on small inputs against hand-computed expected results."""

from __future__ import annotations

import datetime as dt

import pytest

from searchtrail.plans.catalog import QUERIES
from tests.support import (
    NOON,
    card_row,
    log_file_row,
    open_row,
    quick,
    collect_sorted_rows,
    write_tables,
)

DAY = NOON.date()
EVE = NOON - dt.timedelta(days=1)


def noon_plus(seconds: int) -> dt.datetime:
    return NOON + dt.timedelta(seconds=seconds)


# Session 1 has two searches sharing a search ID, a zero-padded ID and a card search.
# Session 2 has no `session_heads` row.
LINK_TABLES = {
    "session_heads": [(1, EVE)],
    "quick_events": [
        quick(1, 1, "a", search_id="7"),
        quick(1, 2, "b", search_id="7"),
        quick(1, 2, "b", search_id="7"),
        quick(1, 3, "c", search_id="007"),
        quick(2, 2, "d", search_id="NO_ID"),
    ],
    "card_events": [card_row(1, 4, [], search_id="8")],
    "open_events": [
        open_row(1, 5, "B_1", "7"),
        open_row(1, 5, "B_1", "7"),
        open_row(1, 6, "A_1", "7", ts=None),
        open_row(1, 7, "C_1", "8"),
        open_row(2, 1, "A_1", "NO_ID", ts=None),
        open_row(2, 3, "D_1", "7"),
    ],
}
BOTH_SPELLINGS = "ACC_45616 АСС_45616"
CARD_TABLES = {
    "card_events": [
        card_row(
            1,
            1,
            [("$0", BOTH_SPELLINGS), ("$134", BOTH_SPELLINGS), ("$0", "ACC_45616")],
        ),
        card_row(
            1,
            2,
            [
                ("$0", "ACC_456160"),
                ("$134", "acc_45616 ACCx45616"),
                ("$1", BOTH_SPELLINGS),
            ],
        ),
    ],
    "log_files": [
        log_file_row(
            1,
            f"CARD_SEARCH_START\n$0 {BOTH_SPELLINGS}\n$134 {BOTH_SPELLINGS}\n$0 {BOTH_SPELLINGS}",
        )
    ],
}
DWELL_TIME_TABLES = {
    "open_events": [
        open_row(1, seq, "A_1", ts=noon_plus(seconds))
        for seq, seconds in enumerate([0, 10, 40, 140, 2000])
    ],
    "quick_events": [
        quick(2, 1, "a", ts=noon_plus(2000)),
        quick(3, 1, "a", ts=noon_plus(2001)),
    ],
}
# Only session 1 meets both the event count and event rate thresholds.
BOT_SESSION_TABLES = {
    "open_events": [
        open_row(session_id, seq, "A_1", ts=noon_plus(seq * gap_seconds))
        for session_id, num_events, gap_seconds in [(1, 20, 5), (2, 19, 1), (3, 20, 6)]
        for seq in range(num_events)
    ]
}
TRENDING_TABLES = {
    "open_events": [
        open_row(day, seq, "A_1", ts=NOON + dt.timedelta(day))
        for day, num_opens in [(0, 14), (1, 6), (2, 8), (9, 5), (20, 4)]
        for seq in range(num_opens)
    ]
}
REFORMULATION_TABLES = {
    "quick_events": [
        quick(1, seq, text, search_id=str(seq))
        for seq, text in enumerate(["Tax", " tax ", "", "tax  law", "tax", "tax law"])
    ],
    "open_events": [open_row(1, 9, "A_1", "3")],
}

CASES = {
    "impute_open_times": (
        LINK_TABLES,
        [
            (1, 5, NOON, False, "7", "B_1"),
            (1, 6, EVE, True, "7", "A_1"),
            (1, 7, NOON, False, "8", "C_1"),
            (2, 1, None, True, "NO_ID", "A_1"),
            (2, 3, NOON, False, "7", "D_1"),
        ],
    ),
    "link_quick_opens": (
        LINK_TABLES,
        [
            (1, 1, "7", 2, "B_1 A_1"),
            (1, 2, "7", 2, "B_1 A_1"),
            (1, 3, "007", 0, ""),
            (2, 2, "NO_ID", 1, "A_1"),
        ],
    ),
    "link_card_opens": (LINK_TABLES, [(1, 4, "8", 1, "C_1")]),
    "quick_search_opens": (
        LINK_TABLES,
        [
            (1, 1, 5, DAY, "B_1"),
            (1, 1, 6, EVE.date(), "A_1"),
            (1, 2, 5, DAY, "B_1"),
            (1, 2, 6, EVE.date(), "A_1"),
            (2, 2, 1, None, "A_1"),
        ],
    ),
    "daily_doc_opens": (
        LINK_TABLES,
        [(None, "A_1", 1), (EVE.date(), "A_1", 2), (DAY, "B_1", 2)],
    ),
    "card_param_matches": (
        CARD_TABLES,
        [
            (1, 1, "$0", "cyrillic"),
            (1, 1, "$0", "latin"),
            (1, 1, "$134", "cyrillic"),
            (1, 1, "$134", "latin"),
            (1, 2, "$0", "latin"),
        ],
    ),
    "card_match_total": (CARD_TABLES, [(4,)]),
    "document_dwell_times": (DWELL_TIME_TABLES, [("A_1", 3, 1, 140 / 3, 30)]),
    "peak_concurrent_sessions": (DWELL_TIME_TABLES, [(DAY, 3, 2, noon_plus(2000))]),
    "robot_sessions": (BOT_SESSION_TABLES, [(1, 20, 5, 20)]),
    "trending_documents": (
        TRENDING_TABLES,
        [
            ("A_1", DAY, 14, 0, None),
            ("A_1", DAY + dt.timedelta(1), 6, 14, 3),
            ("A_1", DAY + dt.timedelta(9), 5, 8, 4.375),
        ],
    ),
    "query_reformulations": (
        REFORMULATION_TABLES,
        [("tax", "tax law", 2, 1, 1), ("tax law", "tax", 1, 1, 0)],
    ),
}


@pytest.mark.parametrize("name", CASES)
def test_query_returns_expected_rows(spark, tmp_path, name):
    tables, expected = CASES[name]
    assert (
        collect_sorted_rows(QUERIES[name](spark, write_tables(tmp_path, **tables)))
        == expected
    )
