"""Match card searches that reference a tracked document."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import array, array_compact, exists, lit, struct, when

# Card fields in which users enter document ids.
ID_FIELDS = ("$0", "$134")

# The default tracked document, with the Latin and Cyrillic spellings of its id.
TRACKED_DOCUMENT = "ACC_45616"
TRACKED_SPELLINGS = {"latin": "ACC_45616", "cyrillic": "АСС_45616"}


@dataclass(frozen=True)
class CardTarget:
    """Match criteria for card searches: the `fields` to check and the named `spellings` to find."""

    fields: Sequence[str]
    spellings: Mapping[str, str]

    def __post_init__(self) -> None:
        if not self.fields or not self.spellings:
            raise ValueError("a card target needs at least one field and one spelling")

    def matches(self, params: Column) -> Column:
        """Return one `(field, variant)` struct for each spelling found in each target field."""
        checks = [
            _match_spelling(params, field, variant, spelling)
            for field in dict.fromkeys(self.fields)
            for variant, spelling in self.spellings.items()
        ]
        return array_compact(array(*checks))


DEFAULT_TARGET = CardTarget(ID_FIELDS, TRACKED_SPELLINGS)


def _match_spelling(params: Column, field: str, variant: str, spelling: str) -> Column:
    has_match = exists(
        params,
        lambda param: (param["field_code"] == field)
        & param["field_value"].contains(spelling),
    )
    return when(
        has_match, struct(lit(field).alias("field"), lit(variant).alias("variant"))
    )
