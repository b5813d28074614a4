from __future__ import annotations

import random
import re
from os.path import commonprefix

import pytest

from searchtrail.llm import queries
from searchtrail.llm.line_dedup import dedup_lines, find_duplicate_lines
from tests.llm.corpus import (
    make_documents_df,
    random_text,
    read_table_rows,
    random_words,
)
from tests.support import sort_rows, get_physical_plan, collect_sorted_rows


def is_within_edit_distance(a, b, max_edits):
    if a == b or not max_edits or abs(len(a) - len(b)) > max_edits:
        return a == b
    prefix_len = len(commonprefix([a, b]))
    a, b = a[prefix_len:], b[prefix_len:]
    return any(
        is_within_edit_distance(*suffixes, max_edits - 1)
        for suffixes in ((a[1:], b), (a, b[1:]), (a[1:], b[1:]))
    )


def words_of(line):
    unspaced_script_pattern = "[฀-႟ក-៿　-鿿\U00020000-\U0003ffff]"
    return tuple(re.sub(unspaced_script_pattern, r" \g<0> ", line).encode().split())


def brute_force(rows, max_edits, min_words=5):
    seen, duplicates = set(), []
    for doc_id, text in sorted(rows):
        for line_no, line in enumerate(map(words_of, text.split("\n"))):
            if line:
                allowed_edits = max_edits if len(line) >= min_words else 0
                if any(
                    is_within_edit_distance(line, other, allowed_edits)
                    for other in seen
                ):
                    duplicates.append((doc_id, line_no))
                seen.add(line)
    return duplicates


def make_edited_corpus(lengths):
    """Build documents with up to three random edits per line, to cover all distances and positions."""
    rng = random.Random(1)
    vocabulary = ["a", "b", "ab", "é", "🙂", "字"]
    lines = []
    for length in lengths:
        original = rng.choices(vocabulary, k=length)
        for num_edits in (0, 0, 1, 1, 1, 1, 2, 2, 3):
            line = original
            for _ in range(num_edits):
                pos = rng.choice(
                    [0, len(line), len(line) // 2, *[rng.randint(0, len(line))] * 5]
                )
                new_words = rng.choice(["", "", *vocabulary]).split()
                line = line[:pos] + new_words + line[pos + rng.randint(0, 1) :]
            lines.append(rng.choice([" ", " ", " \t"]).join(line))
    rng.shuffle(lines)
    return [
        (-start, "\n".join(lines[start : start + 7]))
        for start in range(0, len(lines), 7)
    ]


@pytest.mark.parametrize(
    ("edits", "lengths"),
    [(0, range(40)), (1, [*range(100), 255, 256, 511, 512, 513, 9000]), (2, range(20))],
)
def test_duplicate_lines_match_brute_force(spark, edits, lengths):
    rows = make_edited_corpus(lengths)
    assert collect_sorted_rows(
        find_duplicate_lines(make_documents_df(spark, rows), edits)
    ) == brute_force(rows, edits)


def test_lower_min_words_enables_fuzzy_matching_of_short_lines(spark):
    rows = make_edited_corpus(range(8))
    actual = find_duplicate_lines(make_documents_df(spark, rows), min_words=1)
    assert collect_sorted_rows(actual) == brute_force(rows, 1, min_words=1)


def test_single_word_edit_is_duplicate_unless_line_is_short(spark):
    line = random_words(random.Random(3), 111)
    replaced = [*line[:60], "replacement", *line[61:]]
    inserted = ["inserted", *line]
    edited_twice = ["one", *line[1:-1], "two"]
    texts = [
        " ".join(words) for words in (line, replaced, inserted, line[:-1], edited_twice)
    ]
    texts += [
        "Und.",
        "And.",
        "see page 4",
        "see page 5",
        "今天的天气非常好",
        "明天的天气非常好",
    ]
    actual = find_duplicate_lines(make_documents_df(spark, enumerate(texts)))
    assert collect_sorted_rows(actual) == [(1, 0), (2, 0), (3, 0), (10, 0)]


def test_edge_cases_and_very_long_texts(spark):
    long_line = random_text(random.Random(2), 100_000)
    changed = f"{long_line[:400_001]}#{long_line[400_002:]}"
    cases = [
        (
            1,
            "first line\n\n \nfirst line\nfirst line\r\nlast\n",
            "first line\n\n \nlast\n",
        ),
        (2, None, None),
        (3, "", ""),
        (4, "first lime", "first lime"),
        (5, "twice stored\nlast", "twice stored"),
        (5, "twice stored\nlast", "twice stored"),
        (6, long_line, long_line),
        (7, f"{changed}\n\nits own", "\nits own"),
        (8, "again\n" * 50_000, "again\n"),
        (9, " first  lime", ""),
        (None, "its own\nwithout an id", "without an id"),
    ]
    docs = make_documents_df(spark, [case[:2] for case in cases])
    deduplicated = dedup_lines(docs)
    assert deduplicated.columns == docs.columns and "Python" not in get_physical_plan(
        deduplicated
    )
    assert collect_sorted_rows(deduplicated, "doc_id", "text") == sort_rows(
        case[::2] for case in cases
    )


def test_query_matches_brute_force(spark, small_data):
    rows = read_table_rows(small_data, "documents", "doc_id", "text")
    duplicates = set(brute_force(rows, 1))
    expected = []
    for doc_id, text in rows:
        deduplicated_text = "\n".join(
            line
            for line_no, line in enumerate(text.split("\n"))
            if (doc_id, line_no) not in duplicates
        )
        expected.append((doc_id, deduplicated_text, len(deduplicated_text)))
    actual = queries.line_dedup(spark, small_data)
    assert collect_sorted_rows(actual, "doc_id", "text", "n_chars") == sort_rows(
        expected
    )


def test_empty_input(spark):
    assert dedup_lines(make_documents_df(spark, [])).collect() == []
