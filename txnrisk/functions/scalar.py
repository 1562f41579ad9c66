"""Column expressions shared by the operators.

All helpers build JVM-side expressions, so they stay inside whole-stage codegen.
The session runs with ANSI mode, so division goes through ``try_divide`` and
text-to-number parsing through ``try_cast``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INF = float("inf")
MICROS_PER_DAY = 86_400_000_000


def col_(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: Column | str) -> Column:
    """NaN becomes SQL null; other values pass through."""
    c = col_(c)
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c)


def clip(c: Column | str, lo: float | None = None, hi: float | None = None) -> Column:
    """Clamp to [lo, hi]; null and NaN stay null."""
    v = F.nanvl(col_(c).cast("double"), F.lit(None).cast("double"))
    out = F.when(F.lit(False), v)
    if lo is not None:
        out = out.when(v < F.lit(lo), F.lit(float(lo)))
    if hi is not None:
        out = out.when(v > F.lit(hi), F.lit(float(hi)))
    return out.otherwise(v)


def finite_or_null(c: Column) -> Column:
    """Null for NaN and infinities, the value otherwise."""
    return F.when(F.isnan(c) | c.isin(INF, -INF), F.lit(None).cast("double")).otherwise(c)


def safe_ratio(num: Column | str, den: Column | str, default: float) -> Column:
    """num / den, or ``default`` when den is 0 or the quotient is null, NaN or infinite."""
    q = F.try_divide(col_(num).cast("double"), col_(den).cast("double"))
    return F.coalesce(finite_or_null(q), F.lit(float(default)))


def pair_key(buyer: Column | str = "buyer_id", supplier: Column | str = "supplier_id") -> Column:
    """The buyer-supplier pair key ``<buyer>::<supplier>``."""
    return F.concat(col_(buyer), F.lit("::"), col_(supplier))


def round_half_even(c: Column | str, digits: int) -> Column:
    """Round the (floating) scaled value half to even: rint(x * 10^d) / 10^d."""
    scale = float(10 ** digits)
    return F.rint(col_(c) * F.lit(scale)) / F.lit(scale)


def round_exact_tenth(c: Column | str) -> Column:
    """Round to one decimal, deciding ties on the exact binary value, half to even.

    x * 10 is formed as x * 8 + x * 2 (both exact); the rounding error of that sum
    is recovered exactly (two-sum), so a product that lands on .5 only because of
    floating rounding is pushed to the side where the exact value lies.
    """
    x = col_(c).cast("double")
    a = x * F.lit(8.0)
    b = x * F.lit(2.0)
    s = a + b
    bb = s - a
    err = (a - (s - bb)) + (b - bb)
    fl = F.floor(s).cast("double")
    tie = (s - fl) == F.lit(0.5)
    exact = F.when(tie & (err > 0), fl + 1.0).when(tie & (err < 0), fl).otherwise(F.rint(s))
    return exact / F.lit(10.0)


def round_to_tens(c: Column | str) -> Column:
    """Round to the nearest 10, half to even."""
    return F.rint(col_(c) / F.lit(10.0)) * F.lit(10.0)


def seeded_uniform(seed: int, tag: str, key: Column | str) -> Column:
    """A reproducible uniform draw in [0, 1) from (seed, tag, row key).

    The first 13 hex digits of md5 give 52 random bits; the value depends only
    on the row key, never on partitioning or task order.
    """
    text = F.concat_ws("|", F.lit(str(seed)), F.lit(tag), col_(key).cast("string"))
    bits = F.conv(F.substring(F.md5(text), 1, 13), 16, 10).cast("long")
    return bits.cast("double") / F.lit(float(2 ** 52))


def floor_days(start: Column | str, end: Column | str) -> Column:
    """Whole days from start to end, floored (minus one hour gives -1)."""
    micros = F.timestamp_diff("MICROSECOND", col_(start), col_(end))
    return F.floor(micros / F.lit(float(MICROS_PER_DAY)))


def add_days(ts: Column | str, days: Column | str) -> Column:
    """Timestamp plus a (possibly negative or null) number of days."""
    return F.timestamp_add("DAY", col_(days).cast("long"), col_(ts))


_DECIMAL_RE = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


def parse_decimal(c: Column | str) -> Column:
    """Text to double: surrounding spaces ignored; anything but a decimal number is null."""
    t = F.trim(col_(c).cast("string"))
    return F.when(t.rlike(_DECIMAL_RE), t.try_cast("double")).otherwise(F.lit(None).cast("double"))


def parse_whole(c: Column | str) -> Column:
    """Text to int: a decimal number with no fractional part, else null."""
    v = parse_decimal(c)
    ok = v.isNotNull() & (v == F.floor(v)) & (F.abs(v) < F.lit(2.0 ** 31))
    return F.when(ok, v.cast("int")).otherwise(F.lit(None).cast("int"))


_ISO_RE = r"^([0-9]{4})-([0-9]{2})-([0-9]{2})([T ]([0-9]{2}):([0-9]{2}):([0-9]{2}))?$"
_US_RE = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}) ([0-9]{1,2}):([0-9]{2})$"


def parse_timestamp(c: Column | str) -> Column:
    """Parse yyyy-MM-dd, yyyy-MM-dd HH:mm:ss, yyyy-MM-ddTHH:mm:ss or M/d/yyyy H:mm.

    The result has no time zone; other text, and impossible dates, give null.
    """
    t = F.trim(col_(c).cast("string"))

    def part(regex: str, i: int) -> Column:
        return F.regexp_extract(t, regex, i)

    def num(regex: str, i: int, default: int = 0) -> Column:
        p = part(regex, i)
        return F.when(p == "", F.lit(default)).otherwise(p.cast("int"))

    iso = F.try_make_timestamp_ntz(
        num(_ISO_RE, 1), num(_ISO_RE, 2), num(_ISO_RE, 3),
        num(_ISO_RE, 5), num(_ISO_RE, 6), num(_ISO_RE, 7).cast("decimal(16,6)"))
    us = F.try_make_timestamp_ntz(
        num(_US_RE, 3), num(_US_RE, 1), num(_US_RE, 2),
        num(_US_RE, 4), num(_US_RE, 5), F.lit(0).cast("decimal(16,6)"))
    return (F.when(t.rlike(_ISO_RE), iso)
            .when(t.rlike(_US_RE), us)
            .otherwise(F.lit(None).cast("timestamp_ntz")))


def ntz_literal(value) -> Column:
    """A timestamp_ntz literal from a naive datetime or ISO text."""
    text = value.isoformat(sep=" ") if hasattr(value, "isoformat") else str(value)
    return F.lit(text).cast("timestamp_ntz")
