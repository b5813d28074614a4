"""Detect licence notices and SPDX tags in text with a single Aho-Corasick pass."""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_min, coalesce, lit

from searchtrail.llm.batches import apply_text_udf

# Maps lower-case notice phrases to licence families.
BASE_NOTICES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
NOTICES = {
    **BASE_NOTICES,
    "gnu lesser general public license": "lgpl",
    "gnu library general public license": "lgpl",
    "gnu affero general public license": "agpl",
    "gnu free documentation license": "gfdl",
    "mozilla public license": "mpl",
    "eclipse public license": "epl",
    "bsd license": "bsd",
    "redistribution and use in source and binary forms": "bsd",
    "permission is hereby granted free of charge": "mit",
    "isc license": "isc",
    "creative commons attribution": "cc-by",
    "creative commons attribution sharealike": "cc-by-sa",
    "creative commons attribution noncommercial": "cc-by-nc",
    "creative commons attribution noderivatives": "cc-by-nd",
    "cc by sa": "cc-by-sa",
    "cc by nc": "cc-by-nc",
    "cc by nd": "cc-by-nd",
    "cc0": "cc0",
    "released into the public domain": "unlicense",
    "all rights reserved": "reserved",
}

# Permissiveness of each licence family, from 0 (no reuse) to 1 (unconditional reuse).
PERMISSIVENESS_SCORES = {
    **dict.fromkeys(["cc0", "unlicense", "0bsd"], 1.0),
    **dict.fromkeys(["mit", "bsd", "isc", "zlib", "apache"], 0.9),
    "cc-by": 0.8,
    **dict.fromkeys(["lgpl", "mpl", "epl"], 0.6),
    **dict.fromkeys(["gpl", "gfdl", "cc-by-sa"], 0.4),
    "agpl": 0.3,
    **dict.fromkeys(["cc-by-nc", "cc-by-nd"], 0.1),
    "unknown": 0.0,
}

# Linking exceptions make a copyleft licence as permissive as the LGPL.
LINKING_EXCEPTIONS = (
    "classpath-exception",
    "gcc-exception",
    "llvm-exception",
    "linux-syscall-note",
)

_SPDX_TAG = "spdx license identifier"
_PRECEDENCE = {"or": 1, "and": 2, "with": 3}
_WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
_TO_SPACES = bytes(byte if _WORD.match(bytes([byte])) else 0x20 for byte in range(256))
_TOKEN = re.compile(rb"[ \t:]*([()]|[0-9a-z](?:[0-9a-z.:-]*[0-9a-z])?\+?)")

_FINDING_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "word": pa.int64(),
        "statement": pa.string(),
        "labels": pa.list_(pa.string()),
        "freedom": pa.float64(),
    }
)
_SCAN_RESULT_TYPE = pa.struct(
    {"n_words": pa.int64(), "findings": pa.list_(_FINDING_TYPE)}
)


class LicenseTerms(NamedTuple):
    """The licence families and permissiveness score of an evaluated licence expression."""

    labels: frozenset[str]
    freedom: float


def scan_licenses(
    docs_df: DataFrame, notices: Mapping[str, str] = NOTICES
) -> DataFrame:
    """Scan each row for licence statements and return `doc_id, n_words, findings, score`.

    Words are runs of digits, letters and non-ASCII characters, with A-Z lower-cased. Each finding
    has a `kind` (`notice` or `tag`), `word` (zero-based index of its first word), `statement` (the
    phrase or expression), `labels` (licence families) and `freedom` (permissiveness). All statements
    in a text apply, so `score` is the minimum `freedom`, or 0 if no rights are granted. A notice has
    a null `freedom` if it is inside a tag or its family is not in `PERMISSIVENESS_SCORES`.

    Null and empty texts have no words or findings. Overlapping notices are all reported. Malformed
    expressions are labelled `unknown`. Texts are never truncated. Rows are scanned independently,
    so null and duplicate ids pass through. Empty input gives empty output.
    """
    automaton = ahocorasick.Automaton()
    for phrase, label in {**notices, _SPDX_TAG: None}.items():
        words = _WORD.findall(phrase.encode().lower())
        automaton.add_word(_pad_with_spaces(words), (phrase, len(words), label))
    automaton.make_automaton()

    def scan_batch(texts: pa.Array) -> list[tuple]:
        return [
            _scan_text(text.lower(), automaton)
            for text in texts.cast(pa.binary()).to_pylist()
        ]

    scanned_df = docs_df.select(
        "doc_id", apply_text_udf("text", scan_batch, _SCAN_RESULT_TYPE).alias("scan")
    )
    score = coalesce(array_min("scan.findings.freedom"), lit(0.0))
    return scanned_df.select("doc_id", "scan.*", score.alias("score"))


def evaluate_license_expression(
    text: bytes, start: int = 0
) -> tuple[LicenseTerms, int]:
    """Evaluate the lower-case licence expression at `start` and return its terms and end offset.

    Uses the shunting-yard algorithm, with operator precedence `with` > `and` > `or`. Parsing stops
    at the first token that cannot continue the expression, such as a comment terminator.
    """
    operands: list[LicenseTerms | str] = []
    operators: list[str] = []

    def apply_operators(min_precedence: int) -> None:
        while operators and _PRECEDENCE.get(operators[-1], 0) >= min_precedence:
            operands[-2:] = [_combine_terms(operators.pop(), *operands[-2:])]

    end, depth, expects_operand = start, 0, True
    for token, token_end in _tokenize(text, start):
        if expects_operand and token == "(":
            operators.append(token)
            depth += 1
        elif expects_operand and token != ")" and token not in _PRECEDENCE:
            operands.append(token)
            expects_operand = False
        elif not expects_operand and token in _PRECEDENCE:
            apply_operators(_PRECEDENCE[token])
            operators.append(token)
            expects_operand = True
        elif not expects_operand and token == ")" and depth:
            apply_operators(1)
            operators.pop()
            depth -= 1
        else:
            break
        end = token_end
    if expects_operand or depth:
        return _resolve_terms("unknown"), end
    apply_operators(1)
    return _resolve_terms(operands[0]), end


def _tokenize(text: bytes, position: int) -> Iterator[tuple[str, int]]:
    while match := _TOKEN.match(text, position):
        position = match.end()
        yield match[1].decode(), position


def _resolve_terms(value: LicenseTerms | str) -> LicenseTerms:
    """Resolve an identifier to its family by longest prefix match, e.g. `gpl-2.0+` to `gpl`."""
    if isinstance(value, LicenseTerms):
        return value
    families = (
        name
        for name in PERMISSIVENESS_SCORES
        if f"{value.rstrip('+')}-".startswith(f"{name}-")
    )
    family = max(families, key=len, default="unknown")
    return LicenseTerms(frozenset([family]), PERMISSIVENESS_SCORES[family])


def _combine_terms(
    operator: str, left: LicenseTerms | str, right: LicenseTerms | str
) -> LicenseTerms:
    """Apply an SPDX operator. `or` takes the higher permissiveness score and `and` the lower."""
    left = _resolve_terms(left)
    if operator == "with":
        allows_linking = isinstance(right, str) and right.startswith(LINKING_EXCEPTIONS)
        exception_applies = allows_linking and left.freedom > 0
        return (
            LicenseTerms(left.labels, max(left.freedom, PERMISSIVENESS_SCORES["lgpl"]))
            if exception_applies
            else left
        )
    right = _resolve_terms(right)
    combine_scores = max if operator == "or" else min
    return LicenseTerms(
        left.labels | right.labels, combine_scores(left.freedom, right.freedom)
    )


def _pad_with_spaces(words: list[bytes]) -> str:
    """Join words with spaces and pad both ends so that phrases match only on word boundaries."""
    return f" {b' '.join(words).decode('latin-1')} "


def _scan_text(
    text: bytes, automaton: ahocorasick.Automaton
) -> tuple[int, list[tuple]]:
    words = text.translate(_TO_SPACES).split()
    padded_text = _pad_with_spaces(words)
    findings, word_ends = [], []
    words_read, position, expression_end = 0, 0, 0
    for end, (phrase, phrase_length, label) in automaton.iter(padded_text):
        words_read += padded_text.count(" ", position, end)
        position = end
        if label is None and not word_ends:
            word_ends = [match.end() for match in _WORD.finditer(text)]
        is_in_tag = bool(word_ends) and word_ends[words_read - 1] <= expression_end
        if label is not None:
            permissiveness = None if is_in_tag else PERMISSIVENESS_SCORES.get(label)
            findings.append(
                ("notice", words_read - phrase_length, phrase, [label], permissiveness)
            )
        elif not is_in_tag:
            start = word_ends[words_read - 1]
            terms, expression_end = evaluate_license_expression(text, start)
            expression = text[start:expression_end].lstrip(b" \t:").decode()
            findings.append(
                (
                    "tag",
                    words_read - phrase_length,
                    expression,
                    sorted(terms.labels),
                    terms.freedom,
                )
            )
    return len(words), findings
