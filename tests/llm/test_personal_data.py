"""All addresses, numbers and keys in this module are synthetic test data."""

from __future__ import annotations

import hashlib
import random
import re

from searchtrail.llm import queries
from searchtrail.llm.personal_data import find_personal_data
from tests.llm.corpus import make_documents_df, read_table_rows
from tests.support import sort_rows


def extract_digits(value):
    return [int(digit) for digit in re.findall("[0-9]", value)]


def is_card(value):
    digits = extract_digits(value)[::-1]
    checksum = sum(digits[0::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 16 <= len(digits) <= 19 and checksum % 10 == 0


REFERENCE_FORMATS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 8 <= len(extract_digits(value)) <= 15,
    ),
}


def brute_force(doc_id, text):
    spans = [
        [
            f"{kind}:{m.start()}:{m.end()}"
            for m in re.finditer(pattern, text or "")
            if is_valid(m[0])
        ]
        for kind, (pattern, is_valid) in REFERENCE_FORMATS.items()
    ]
    return (
        doc_id,
        *map(len, spans),
        hashlib.sha256(",".join(sum(spans, [])).encode()).hexdigest(),
    )


def detect_pii_values(spark, texts, **kwargs):
    rows = find_personal_data(
        make_documents_df(spark, enumerate(texts)), **kwargs
    ).collect()
    spans = [(texts[row.doc_id], span) for row in rows for span in row.spans]
    return sorted((span.kind, text[span.start : span.end]) for text, span in spans)


def test_query_matches_brute_force_on_typical_and_edge_case_rows(
    spark, medium_data, tmp_path
):
    fragments = "a@b.c _ @ . - + +1 ( ) 255 256 0 1.2.3.4 4111111111111111 🙂 é x 00000000000007".split()
    fragments += [" ", "\n", "4111 1111-1111 1111", "+44 20 7946 0000", "99999999999"]
    rng = random.Random(1)
    edge_cases = [
        None,
        "",
        *("".join(rng.choices(fragments, k=25)) for _ in range(600)),
    ]
    rows = read_table_rows(medium_data, "documents", "doc_id", "text") + list(
        enumerate(edge_cases, 5000)
    )
    rows += [(None, "a@b.c"), rows[-1], rows[-1]]
    make_documents_df(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")

    actual = queries.personal_data_scan(spark, str(tmp_path)).collect()
    assert sort_rows(row[:6] for row in actual) == sort_rows(
        brute_force(*row) for row in rows
    )
    for row in actual:
        seed_spans = re.sub(",?identifier.*", "", row.spans)
        assert hashlib.sha256(seed_spans.encode()).hexdigest() == row.base_sha256


def test_confidence_propagates_from_seeds_through_patterns(spark):
    texts = [f"Please contact user{i}@example.org" for i in range(60)]
    texts += [f"Please contact KX-{i}00-Q" for i in range(8)]
    texts += [f"Badge KX-{i}00-Q" for i in range(8)] + ["Badge ZZ_991177"]
    texts += [f"Built in 19{i}-2000" for i in range(10, 40)] + ["Built in 10.0.0.1"]
    texts += [
        "Please contact somebody",
        "Please contact 999.1.1.1",
        "Please contact id/10.0.0.2",
    ]
    after_one_pass, after_three_passes = (
        {
            value
            for kind, value in detect_pii_values(spark, texts, passes=passes)
            if kind == "identifier"
        }
        for passes in (1, 3)
    )
    assert after_one_pass == {f"KX-{i}00-Q" for i in range(8)}
    assert after_three_passes == after_one_pass | {"ZZ_991177"}


def test_detects_usernames_obfuscated_emails_and_spaced_numbers(spark):
    values = [
        "jane.doe[at]example.org",
        "@jane_doe",
        "555 123 4567",
        "(555) 123-4567",
        "jane_doe",
    ]
    values += [
        "jane99 (at) example (dot) org",
        "jane at example dot org",
        "555 1234567",
        "@jd",
    ]
    texts = [f"Please contact user{i}@example.org" for i in range(60)]
    texts += [f"Please contact {value}." for value in [*values, "somebody", "5 people"]]
    texts += ["Thanks to @jane_doe", "Open read_me.txt", "Count 100 200 300"]
    identifiers = [
        value
        for kind, value in detect_pii_values(spark, texts, passes=1)
        if kind == "identifier"
    ]
    assert identifiers == sorted([*values, "@jane_doe"])


def test_common_loose_matches_are_rejected_without_masking_an_identifier(spark):
    texts = [f"Sent to user{i}@example.org" for i in range(20)] + ["Sent to KX-100-Q"]
    texts += [f"Sent to tray_{letter}" for letter in "abcdefghijklmnopqrst"]
    identifiers = [
        value
        for kind, value in detect_pii_values(spark, texts, passes=1)
        if kind == "identifier"
    ]
    assert identifiers == ["KX-100-Q"]


def test_very_long_texts_take_linear_time(spark):
    texts = [
        "a" * 500_000 + " x@y.z",
        "1" * 500_000,
        "1 " * 200_000,
        "1.1.1.1, " * 30_000,
    ]
    long_email = "x@y" + ".z" * 100_000
    expected = [
        ("email", "x@y.z"),
        ("email", long_email),
        *[("ip", "1.1.1.1")] * 30_000,
    ]
    assert detect_pii_values(spark, [*texts, long_email], passes=1) == expected


def test_empty_input(spark):
    assert find_personal_data(make_documents_df(spark, [])).collect() == []
