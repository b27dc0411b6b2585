"""Column expressions for cleaning text fields. All are built-in Spark expressions,
so they run inside whole-stage code generation."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: Column | str) -> Column:
    """Remove all leading and trailing white space (tabs and newlines too), as
    Python's ``str.strip`` does; Spark's ``trim`` only removes spaces."""
    return F.regexp_replace(col_of(c), r"^\s+|\s+$", "")


def lenient_int(c: Column | str) -> Column:
    """Integer value of text that is an optional sign followed by ASCII digits
    (after stripping white space); 0 for anything else ('RQST', '1.5', '', null) and
    for more digits than a BIGINT holds."""
    s = strip_ws(c)
    return F.when(s.rlike(r"^[+-]?[0-9]+$"), F.coalesce(s.try_cast("long"), F.lit(0))).otherwise(F.lit(0)).cast("long")


def parse_effective_date(c: Column | str) -> Column:
    """Day-month-year text such as ``01-MAY-2025`` or ``1-MAY-2025`` to a date;
    the month is in capitals. Impossible dates (``31-FEB-2024``), other text, empty text
    and null give null."""
    text = col_of(c)
    return F.when(text.rlike(r"^[0-9]{1,2}-[A-Z]{3}-[0-9]{4}$"), F.try_to_date(text, "d-MMM-yyyy"))


def parse_unit_price(c: Column | str, kind: str = "decimal(11,2)") -> Column:
    """Zero-padded decimal text such as ``000001234.56`` to ``kind``;
    blank or non-numeric text, and a price too large for the type, gives null."""
    s = strip_ws(c)
    ok = s.rlike(r"^[+-]?[0-9]+(\.[0-9]+)?$")
    return F.when(ok, s.try_cast("decimal(38,10)")).try_cast(kind)


def map_values(c: Column | str, mapping: Mapping[str, str], default: str) -> Column:
    """Map exact values through ``mapping``; anything else, null included, is ``default``."""
    expr = None
    source = col_of(c)
    for key, value in mapping.items():
        cond = source == F.lit(key)
        expr = F.when(cond, F.lit(value)) if expr is None else expr.when(cond, F.lit(value))
    return F.lit(default) if expr is None else expr.otherwise(F.lit(default))


def group_mapping(groups: Mapping[str, Sequence[str]]) -> dict[str, str]:
    """Invert ``{group: [values]}`` into ``{value: group}``."""
    return {value: group for group, values in groups.items() for value in values}


# Sales regions by mailing state, as the contact analysis assigns them.
SALES_REGIONS = {
    "West": ["CA", "WA", "OR"],
    "Northeast": ["NY", "MA", "NJ"],
    "South": ["TX", "FL"],
}
OTHER_REGION = "Other"


def region_of(state: Column | str, regions: Mapping[str, Sequence[str]] = SALES_REGIONS,
              default: str = OTHER_REGION) -> Column:
    """Sales region of an exact, case-sensitive state code; unknown and null give ``default``."""
    return map_values(state, group_mapping(regions), default)


def whole_word_pattern(words: Sequence[str]) -> str:
    """Case-insensitive regex matching any of ``words`` as a whole word, where a
    word boundary lies between a letter or digit and anything else."""
    alternatives = "|".join(_escape(w) for w in words)
    return r"(?i)(?<![\p{L}\p{N}])(?:" + alternatives + r")(?![\p{L}\p{N}])"


def _escape(word: str) -> str:
    special = set(r"\.^$|?*+()[]{}")
    return "".join("\\" + ch if ch in special else ch for ch in word)
