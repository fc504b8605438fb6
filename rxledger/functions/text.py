"""Column expressions for cleaning landed text.

Every helper returns a ``Column`` built from Spark built-ins, so the work stays
inside whole-stage code generation and runs wherever the column is used.
Feeds arrive as text; these turn that text into typed values with the
lenient rules the reports rely on (junk money is 0, junk identifiers are null).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(18,4)"

# Unicode-aware edge whitespace, so tabs, newlines and non-breaking spaces go too.
_EDGE_WS = r"(?U)^\s+|\s+$"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def strip_ws(col: Column | str) -> Column:
    """Remove all edge whitespace (``trim`` would leave tabs and newlines)."""
    return F.regexp_replace(_c(col), _EDGE_WS, "")


def blank_to_null(col: Column | str) -> Column:
    """Edge-stripped text, or null when nothing is left."""
    s = strip_ws(col)
    return F.when(s != "", s)


def title_case(col: Column | str) -> Column:
    """Capitalize each run of letters: first letter upper, the rest lower.

    A run restarts after any non-letter, so ``o'neil-vega 10mg/ml`` becomes
    ``O'Neil-Vega 10Mg/Ml`` (``initcap`` alone only restarts after spaces).
    Built from codegen'd built-ins: original spaces are parked as U+0002, a
    space is put before every letter that follows a non-letter, ``initcap``
    capitalizes, and the inserted spaces are removed again.
    """
    parked = F.replace(_c(col), F.lit(" "), F.lit("\u0002"))
    split = F.regexp_replace(parked, r"(\P{L})(?=\p{L})", "$1 ")
    titled = F.replace(F.initcap(split), F.lit(" "), F.lit(""))
    return F.replace(titled, F.lit("\u0002"), F.lit(" "))


def money(col: Column | str, default: float | int | None = 0, strip_currency: bool = True) -> Column:
    """Parse money text as ``decimal(18,4)``.

    ``$`` and ``,`` are removed first unless ``strip_currency`` is false; text
    that still is not a number (``tbd``, ``(5)``, ``nan``, empty) becomes
    ``default``.
    """
    text = F.regexp_replace(_c(col), r"[$,]", "") if strip_currency else _c(col)
    value = text.try_cast(MONEY)
    if default is None:
        return value
    return F.coalesce(value, F.lit(default).cast(MONEY))


def integer_text(col: Column | str) -> Column:
    """Identifier as integer text: ``1000000001.0`` becomes ``1000000001``.

    Anything that is not digits with an optional all-zero fraction is null.
    """
    digits = F.regexp_extract(strip_ws(col), r"^([0-9]+)(\.0*)?$", 1)
    return digits.try_cast("bigint").cast("string")


def zip5(col: Column | str) -> Column:
    """First five characters of a postal code (ZIP+4 loses its suffix)."""
    return F.substring(_c(col), 1, 5)


def _ts(y: Column, m: Column, d: Column, hh: Column | None = None, mi: Column | None = None,
        ss: Column | None = None) -> Column:
    zero = F.lit(0)
    return F.try_make_timestamp_ntz(
        y.try_cast("int"), m.try_cast("int"), d.try_cast("int"),
        (hh if hh is not None else zero).try_cast("int"),
        (mi if mi is not None else zero).try_cast("int"),
        (ss if ss is not None else zero).try_cast("decimal(8,6)"),
    )


def _parts(text: Column, pattern: str, n: int) -> list[Column]:
    return [F.regexp_extract(text, pattern, i) for i in range(1, n + 1)]


_STRICT_MDY = r"^([0-9]{2})-([0-9]{2})-([0-9]{4})$"


_HM_SUFFIX = r"^[0-9]{1,2}-[0-9]{1,2}-[0-9]{4} [0-9]{2}:[0-9]{2}$"
# Date-only claim forms, tried in order (month and day may have one digit).
CLAIM_DATE_FORMATS = ("M-d-yyyy", "M/d/yyyy", "yyyy-M-d")


def parse_claim_date(col: Column | str) -> Column:
    """Claim date from text: ``M-d-yyyy``, ``M/d/yyyy``, ``yyyy-M-d`` or ``M-d-yyyy HH:mm``.

    Edge whitespace is removed first. Impossible dates (``13-45-2025``,
    ``00-00-0000``) and other text give null. Result is ``timestamp_ntz``,
    built from a date plus an hour-minute interval, so no time zone is
    involved.
    """
    t = strip_ws(col)
    day = F.coalesce(*[F.try_to_date(t, f) for f in CLAIM_DATE_FORMATS])
    with_time = F.when(F.regexp_like(t, F.lit(_HM_SUFFIX)), F.try_to_date(F.substring_index(t, " ", 1), "M-d-yyyy"))
    hh = F.substring(F.substring_index(t, " ", -1), 1, 2).try_cast("int")
    mi = F.substring(F.substring_index(t, " ", -1), 4, 2).try_cast("int")
    timed = F.when((hh < 24) & (mi < 60), with_time.cast("timestamp_ntz") + F.make_dt_interval(F.lit(0), hh, mi))
    return F.coalesce(day.cast("timestamp_ntz"), timed)


def parse_strict_mdy(col: Column | str) -> Column:
    """Date only when the text is exactly ``MM-dd-yyyy`` and a real calendar day."""
    m, d, y = _parts(_c(col), _STRICT_MDY, 3)
    return _ts(y, m, d)


def month_of(ts: Column | str) -> Column:
    """``yyyy-MM`` text of a timestamp or date."""
    return F.date_format(_c(ts), "yyyy-MM")
