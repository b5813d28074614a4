"""Generate small random tables that cover the edge cases possible in the input data.

All text in this module, including the corrupted lines, is synthetic test data.
"""

from __future__ import annotations

import datetime as dt
import random

from tests.support import log_file_row

_WELL_FORMED_TIMES = [
    "01.03.2021_10:00:00",
    "01.03.2021_23:59:59",
    "02.03.2021_00:00:00",
    "10.03.2024_02:30:00",
    "31.04.2021_10:00:00",
    "30.02.2024_24:00:00",
    "29.02.2023_01:02:03",
    "05.10.1582_00:00:00",
]
_EDGE_CASE_TIMES = [
    "",
    "bad",
    "1.03.2021_10:00:00",
    "001.03.2021_10:00:00",
    "01.3.2021_10:00:00",
    "32.01.2021_10:00:00",
    "00.01.2021_10:00:00",
    "01.13.2021_10:00:00",
    "01.01.0000_10:00:00",
    "01.01.2021_24:00:01",
    "01.01.2021_10:60:00",
    "01.01.2021_10:00:60",
    "01.03.2021_10:00:00.250",
    "01.03.2021_10:00:00\xa0",
    "01.03.2021 10:00:00",
    "Mon,_1_Mar_2021_01:00:00_+0300",
    "Mon,_01_Mar_2021_24:00:00_-1800",
    "Tue,_1_Mar_2021_01:00:00_+0300",
    "mon,_1_Mar_2021_01:00:00_+0300",
    "Mon,_1_MAR_2021_01:00:00_+0300",
    "Fri,_31_Apr_2021_01:00:00_+0000",
    "Sat,_31_Apr_2021_01:00:00_+0000",
    "Mon,_1_Mar_2021_01:00:00_+1801",
    "Mon,_1_Mar_2021_01:00:00_+0360",
    "Mon,_1_Mar_2021_01:00:00_+03:00",
]
_SEARCH_IDS = ["1", "1", "2", "007", "7", "-7", "NO_ID"]
_DOCS = [
    "A_9",
    "A_10",
    "ACC_45616",
    "B_1",
    "B_2",
    "DOCF_3",
    "QSA_1",
    "plain",
    "Я_1",
    "_5",
    'q"t,1',
]
_CARD_VALUES = [
    "ACC_45616",
    "АСС_45616",
    "acc_45616",
    "AСС_45616",
    "ACC_456163",
    "ACCx45616",
    "асс_45616",
    "см  АСС_45616,ACC_45616;b_1",
    "A_9\tA_10",
    "B_1\xa0B_2",
    "284",
    "A_1_2",
    "9A_1",
    "x\ry B_2",
]
_QUERIES = [
    "налог",
    "НАЛОГ",
    " налог\t",
    "налоги",
    "нлог",
    "налаг",
    "нлаог",
    "на лог",
    "yfkju",
    "YFKJU",
    "yfkju b",
    "налог  и",
    "",
    " \x0b",
    "\xa0",
    "a",
    "b",
    "ab",
    "aa",
    "a{b}c",
    "x\ry",
    "12.03",
    "ёж",
    "`;",
    "t;",
    "еж",
    "очень длинный запрос " * 8,
    "очень длинный запрос " * 7 + "очень длиный запрос",
]
_FIELDS = ["$0", "$0", "$134", "$134", "$00", "$7", "$"]
# Start just before midnight, a month boundary, and both daylight saving time transitions.
_START_HOURS = [
    (2023, 11, 5, 0),
    (2023, 12, 31, 23),
    (2024, 1, 3, 23),
    (2024, 1, 31, 23),
    (2024, 3, 10, 1),
]


def make_messy_tables(
    seed: int, files: int = 150, sessions: int = 120
) -> dict[str, list[tuple]]:
    rng = random.Random(seed)
    return {
        "log_files": [_random_log_file(rng, file_id) for file_id in range(files)],
        **_random_archive(rng, sessions),
        "watch_terms": [
            ("ACC_45616", "ACC_45616"),
            ("ACC_45616", "ACC_45616"),
            ("ACC_45616", "АСС_45616"),
            ("ACC_456", "ACC_456"),
            ("ACC_456", "ACC_45616"),
            ("any", ""),
            ("A_1", "A_1"),
            ("A_1", "_"),
            ("unseen", "never typed"),
            ("wide", "  АСС_45616,ACC"),
            ("odd", ".*"),
        ],
    }


def _random_log_file(rng: random.Random, file_id: int) -> tuple:
    choice = rng.choice
    landed_at = dt.datetime(2024, rng.randint(1, 3), choice([1, 29]), choice([0, 23]))
    # Files with the same content seed contain the same sessions with different formatting.
    content_rng = random.Random(
        choice([1, 2, rng.random(), rng.random(), rng.random()])
    )
    lines = [_random_log_line(content_rng)] if content_rng.random() < 0.15 else []
    for _ in range(content_rng.choice([0, 1, 1, 2, 4])):
        lines.append(f"SESSION_START {_random_log_time(content_rng)}")
        for _ in range(content_rng.choice([0, 2, 8, 20])):
            lines.extend(_random_log_line(content_rng).split("\n"))
    padding = ["", "", "", " ", "\t", "\x00", "\r", "\n", "\x1f "]
    text = "\n".join(choice(padding) + line + choice(padding) for line in lines)
    raw_bytes = text.encode("cp1251").replace(b"284", b"2\x984")
    bom = b"\xef\xbb\xbf" if rng.random() < 0.1 else b""
    return log_file_row(
        file_id, bom + raw_bytes, choice(["front1", "front2"]), landed_at
    )


def _random_log_time(rng: random.Random) -> str:
    return rng.choice(_WELL_FORMED_TIMES if rng.random() < 0.6 else _EDGE_CASE_TIMES)


def _random_log_line(rng: random.Random) -> str:
    choice = rng.choice
    sep = choice([" ", " ", " ", "  ", "\t", "\x0b", "\r", " \x00 "])
    ts = _random_log_time(rng)
    search_id = choice(_SEARCH_IDS)
    doc = choice(_DOCS)
    results_line = sep.join([search_id, *rng.choices(_DOCS, k=choice([0, 1, 4]))])
    quick_search = f"QS{choice([sep, ''])}{ts}{sep}{{{choice(_QUERIES)}}}"
    field_line = f"{choice(_FIELDS)}{sep}{choice(_CARD_VALUES)}"
    card_search = f"CARD_SEARCH_START{sep}{ts}\n{field_line}\n$0 {choice(_CARD_VALUES)}\nCARD_SEARCH_END"
    well_formed = [
        f"{quick_search}\n{results_line}",
        f"{card_search}\n{results_line}",
        sep.join(["DOC_OPEN", ts, search_id, doc]),
        sep.join(["DOC_OPEN", search_id, doc]),
    ]
    edge_cases = [
        quick_search,
        f"{quick_search} tail",
        f"QS {ts} {{cut",
        "QS } {",
        "QS",
        "QSA_1 A_2",
        results_line,
        field_line,
        "QS {a SESSION_START b}",
        "$0",
        card_search,
        f"CARD_SEARCH_START {ts} extra",
        "CARD_SEARCH_STARTED",
        "CARD_SEARCH_END",
        "CARD_SEARCH_ENDING now",
        "CARD_PRINT",
        f"DOC_OPEN {ts} {search_id} {doc} extra",
        f"DOC_OPENED {search_id} {doc}",
        "DOC_OPEN 1",
        "DOC_OPEN",
        "DOC_PRINT 1",
        "doc_open 1 A_9",
        f"SESSION_END{sep}{ts}",
        "SESSION_END",
        f"SESSION_END {ts} extra",
        f"SESSION_ENDED {ts}",
        "\xa0",
        "…",
        "{x}",
    ]
    return choice(well_formed if rng.random() < 0.6 else edge_cases)


def _random_archive(rng: random.Random, sessions: int) -> dict[str, list[tuple]]:
    choice = rng.choice
    tables = {
        name: []
        for name in ("session_heads", "quick_events", "card_events", "open_events")
    }
    for i in range(sessions):
        session_id = choice([i, -i - 1, 2**62 + i])
        start_ts = dt.datetime(*choice(_START_HOURS), 58)
        if rng.random() < 0.9:
            tables["session_heads"].append(
                (session_id, choice([start_ts] * 5 + [None]))
            )
        gap_seconds = choice(
            [[0, 1, 2, 9], [5, 6], [-40, 29, 30, 1800, 1801], [100, 200_000]]
        )
        event_ts = start_ts
        seq = choice([-3, 0, 0, 4090])
        seen_keys = set()
        docs = [*rng.sample(_DOCS, 3), "", f"C_{i}", f"C_{i + 1}"]
        for _ in range(choice([0, 1, 4, 10, 30])):
            event_ts += dt.timedelta(seconds=choice(gap_seconds))
            seq += choice([0, 1, 1, 1, 1, 2, 9000])
            result_docs = rng.choices(docs, k=choice([0, 1, 3, 7]))
            params = [
                (choice(_FIELDS), choice([*_CARD_VALUES, ""]))
                for _ in range(choice([0, 1, 3]))
            ]
            query = choice([*_QUERIES, "😀a", "😀"])
            name, payload = choice(
                [("quick_events", (query, result_docs))] * 2
                + [("card_events", (params, result_docs))]
                + [("open_events", (choice(docs),))] * 3
            )
            if (name, seq) not in seen_keys:
                seen_keys.add((name, seq))
                loaded_at = event_ts + dt.timedelta(
                    seconds=choice([-5, 60, 60, 86_400, 86_401])
                )
                row = (
                    session_id,
                    seq,
                    choice([event_ts] * 7 + [None]),
                    choice(_SEARCH_IDS),
                    *payload,
                    loaded_at,
                )
                tables[name] += [row] * choice([1, 1, 1, 2, 3])
    for rows in tables.values():
        rng.shuffle(rows)
    return tables
