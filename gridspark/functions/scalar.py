"""Scalar column functions.  All are built-in expressions, so they stay inside
whole-stage code generation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from gridspark.schema import OTHER_CLASS_COLOR, SEVERITY_CATEGORIES, SEVERITY_COLORS

_NTZ_EPOCH = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_seconds(time: Column | str) -> Column:
    """Zone-less timestamp to float seconds since 1970-01-01, read as UTC.

    Counting microseconds from a zone-less epoch never passes through the
    session time zone (2017-08-29 gives 1503964800.0).
    """
    micros = F.timestamp_diff("MICROSECOND", F.expr(_NTZ_EPOCH), _col(time))
    return micros.cast("double") / F.lit(1e6)


def from_epoch_seconds(seconds: Column | str) -> Column:
    """Float seconds since 1970-01-01 (UTC) back to a zone-less timestamp."""
    s = _col(seconds)
    micros = F.round(s * F.lit(1e6)).cast("bigint")
    return F.timestamp_add("MICROSECOND", micros, F.expr(_NTZ_EPOCH))


def days_between(later: Column | str, earlier: Column | str) -> Column:
    """Whole days between two midnight timestamps, as a double."""
    return F.datediff(_col(later).cast("date"), _col(earlier).cast("date")).cast("double")


def recode(c: Column | str, mapping: dict[int, int]) -> Column:
    """Rewrite class values by ``mapping``; other values pass through."""
    c = _col(c)
    out = None
    for old, new in mapping.items():
        out = (F.when(c == F.lit(old), F.lit(new)) if out is None
               else out.when(c == F.lit(old), F.lit(new)))
    return c if out is None else out.otherwise(c)


def severity_category(c: Column | str) -> Column:
    """'D0'..'D4' for classes 0..4, NULL otherwise."""
    c = _col(c)
    cats = F.array(*[F.lit(x) for x in SEVERITY_CATEGORIES])
    return F.when(c.between(0, len(SEVERITY_CATEGORIES) - 1),
                  F.element_at(cats, (c + 1).cast("int")))


def severity_color(c: Column | str) -> Column:
    """Map colour of a class: the D0..D4 ramp, grey for other classes, NULL for NULL."""
    c = _col(c)
    colors = F.array(*[F.lit(x) for x in SEVERITY_COLORS])
    return (F.when(c.isNull(), F.lit(None).cast("string"))
            .when(c.between(0, len(SEVERITY_COLORS) - 1),
                  F.element_at(colors, (c + 1).cast("int")))
            .otherwise(F.lit(OTHER_CLASS_COLOR)))


def format_score(feature: Column | str, score: Column | str, digits: int = 4,
                 label: str = "FI") -> Column:
    """A printable line such as ``'SPEI12: FI = 0.0831'``."""
    return F.format_string(f"%s: {label} = %.{digits}f", _col(feature), _col(score))


def digamma(x: Column | str) -> Column:
    """The digamma function psi(x) for x >= 1, as a column expression.

    Six steps of the recurrence psi(x) = psi(x + 1) - 1/x move the argument
    to u = x + 6, where the asymptotic series is accurate to about 1e-11.
    """
    x = _col(x).cast("double")
    u = x + F.lit(6.0)
    u2 = u * u
    u4 = u2 * u2
    series = (F.log(u) - F.lit(0.5) / u - F.lit(1.0) / (F.lit(12.0) * u2)
              + F.lit(1.0) / (F.lit(120.0) * u4) - F.lit(1.0) / (F.lit(252.0) * u4 * u2)
              + F.lit(1.0) / (F.lit(240.0) * u4 * u4))
    shift = None
    for j in range(6):
        term = F.lit(1.0) / (x + F.lit(float(j)))
        shift = term if shift is None else shift + term
    return series - shift
