"""Text helpers: strict whole-number parsing and positional address splits."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An optional minus sign followed by ASCII digits, anchored at both ends of the text.
WHOLE_NUMBER_PATTERN = r"\A-?[0-9]+\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_whole_number(c, to: str = "bigint") -> Column:
    """Text count to an integer. Spaces around the text are trimmed; what remains must
    be an optional minus sign and digits. NULL, empty text and anything else
    (``'n/a'``, ``'12.0'``) give NULL."""
    trimmed = F.btrim(_col(c), F.lit(" "))
    return F.when(trimmed.rlike(WHOLE_NUMBER_PATTERN), trimmed.try_cast(to))


def unparsable_text(c) -> Column:
    """True for a non-empty text that :func:`parse_whole_number` turns into NULL."""
    trimmed = F.btrim(_col(c), F.lit(" "))
    parsed = parse_whole_number(c)
    return _col(c).isNotNull() & (trimmed != F.lit("")) & parsed.isNull()


def split_first(c, sep: str = ",") -> tuple[Column, Column]:
    """Split at the first ``sep``: the text before it and everything after it,
    untrimmed, later separators kept. Without a separator: the whole text and NULL."""
    c = _col(c)
    pos = F.instr(c, sep)
    before = F.when(pos > 0, c.substr(F.lit(1), pos - 1)).otherwise(c)
    after = F.when(pos > 0, c.substr(pos + F.lit(len(sep)), F.length(c)))
    return before, after


def split_from_right(c, n_parts: int = 3, dots_split: bool = True, max_parts: int = 4) -> list[Column]:
    """Parts counted from the right, as ``PARSENAME`` over the text with commas
    turned into periods. Returns ``[1st from right, 2nd, ...]``. A missing or empty
    part is NULL; more than ``max_parts`` parts make every part NULL."""
    c = _col(c)
    text = F.translate(c, ",", ".") if dots_split else c
    sep = r"\." if dots_split else ","
    parts = F.split(text, sep, -1)
    too_many = F.size(parts) > F.lit(max_parts)
    out = []
    for i in range(1, n_parts + 1):
        part = F.try_element_at(parts, F.lit(-i))
        out.append(F.when(~too_many, F.nullif(part, F.lit(""))))
    return out
