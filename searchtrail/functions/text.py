"""Column expressions for log text, query text and document ids."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    substring_index,
    translate,
    trim,
)

# The logs treat every character from NUL through space (0x00-0x20) as whitespace.
_VISIBLE = r"[^\x00-\x20]"
_TRIMMED_LINE = rf"(?d){_VISIBLE}(?:.*{_VISIBLE})?"

# Characters on the same physical keys in the Latin and Russian keyboard layouts.
LATIN_KEYS = "qwertyuiop[]asdfghjkl;'zxcvbnm,.`"
RUSSIAN_KEYS = "йцукенгшщзхъфывапролджэячсмитьбюё"

# Uppercase Cyrillic letters and their Latin homoglyphs.
CYRILLIC_LOOKALIKES = "АВСЕНКМОРТХ"
LATIN_LOOKALIKES = "ABCEHKMOPTX"


def has_content(text: Column) -> Column:
    """Check whether the text contains a non-whitespace character."""
    return text.rlike(_VISIBLE)


def trim_line(line: Column) -> Column:
    """Strip leading and trailing whitespace from a single line."""
    return regexp_extract(line, _TRIMMED_LINE, 0)


def clean_lines(text: Column) -> Column:
    """Split text into trimmed, non-empty lines. LF is the only line terminator."""
    return regexp_extract_all(text, lit(_TRIMMED_LINE), 0)


def first_line(text: Column) -> Column:
    """Return the text before the first LF."""
    return substring_index(text, "\n", 1)


def query_key(query_text: Column) -> Column:
    """Lowercase a query and normalize its whitespace so that equivalent queries compare equal."""
    # A non-nullable join key avoids re-evaluating the expression for the join's null check.
    return coalesce(trim(regexp_replace(lower(query_text), r"\s+", " ")), lit(""))


def extract_words(text: Column) -> Column:
    """Extract the alphanumeric tokens from the text, in order."""
    return regexp_extract_all(text, lit(r"[\p{L}\p{N}]++"), 0)


def to_russian_layout(text: Column) -> Column:
    """Map Latin keystrokes to the characters they produce on the Russian keyboard layout."""
    return translate(text, LATIN_KEYS, RUSSIAN_KEYS)


def normalize_document_id(text: Column) -> Column:
    """Normalize a user-entered document id to uppercase Latin, replacing Cyrillic homoglyphs."""
    return translate(
        text,
        string.ascii_lowercase + CYRILLIC_LOOKALIKES + CYRILLIC_LOOKALIKES.lower(),
        string.ascii_uppercase + LATIN_LOOKALIKES + LATIN_LOOKALIKES,
    )


def is_document_id(text: Column) -> Column:
    """Check whether the entire text matches `<COLLECTION>_<number>`."""
    return text.rlike(r"\A[A-Z][A-Z0-9]*+_[0-9]++\z")


def extract_collection(doc_id: Column) -> Column:
    """Extract the collection from a document id: the prefix before the first underscore."""
    return substring_index(doc_id, "_", 1)
