"""Column expressions shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, forall, lit, regexp_count

WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column | str) -> Column:
    """Count the words delimited by ASCII whitespace, returning 0 for null."""
    return regexp_count(coalesce(text, lit("")), lit(WORD)).cast("long")


def is_finite_vector(vector: Column | str) -> Column:
    """Return whether the vector is non-null and has no null, infinite or NaN elements."""
    return coalesce(forall(vector, lambda x: F.abs(x) < float("inf")), lit(False))
