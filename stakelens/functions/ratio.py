"""Column expressions that read stake ratios stored as text.

Source systems store a held fraction as free text. Accepted are an optional sign
and then a decimal number with the point anywhere and an optional exponent, a
hexadecimal number with a binary exponent (``0x1.8p-1`` is 0.75), or the words
``NaN`` and ``Infinity``. A number may end in ``d`` or ``f``, in either case,
which changes nothing. Characters up to U+0020 around the text are ignored.
Everything else (``""``, ``12%``, ``0,25``, ``1/3``, ``nan``, full-width digits,
other white space) is malformed. There is no range check: ``35`` is 35.0 and
``-0.01`` stays negative.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_PADDING = r"[\x00-\x20]*"
_DECIMAL = r"([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
_HEXADECIMAL = r"0[xX]([0-9a-fA-F]+\.?[0-9a-fA-F]*|\.[0-9a-fA-F]+)[pP][+-]?[0-9]+"
RATIO_TEXT_PATTERN = rf"^{_PADDING}[+-]?(NaN|Infinity|({_DECIMAL}|{_HEXADECIMAL})[dDfF]?){_PADDING}\z"


def _as_column(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ratio_text_is_malformed(text: Column | str) -> Column:
    """True where the text is present but is not a number; false for null text."""
    text = _as_column(text)
    return text.isNotNull() & ~text.rlike(RATIO_TEXT_PATTERN)


def parse_ratio(text: Column | str, *, null_as: float | None = 0.0,
                on_malformed: str = "fail") -> Column:
    """Reads ratio text as the double nearest the written value.

    ``null_as`` replaces a null text (the daily job treats a missing ratio as
    a zero stake). ``on_malformed`` is ``"fail"`` to stop the whole query with
    an error, or ``"null"`` to give null; the check does not depend on the
    session's ANSI setting.
    """
    if on_malformed not in ("fail", "null"):
        raise ValueError("on_malformed must be 'fail' or 'null'")
    text = _as_column(text)
    stripped = F.regexp_replace(text, r"^[\x00-\x20]+|[\x00-\x20]+\z", "")
    value = stripped.try_cast("double")
    if on_malformed == "fail":
        bad = F.raise_error(F.concat(F.lit("malformed stock ratio text: '"), text, F.lit("'")))
    else:
        bad = F.lit(None).cast("double")
    missing = F.lit(null_as).cast("double")
    return (F.when(text.isNull(), missing)
            .when(text.rlike(RATIO_TEXT_PATTERN), value)
            .otherwise(bad))
