"""Display formats for dashboard figures, rounded on the exact binary value.

Spark's ``round`` and ``format_number`` round the shortest decimal form of a
double, so 2.675 becomes 2.68 although the double is 2.67499999... . These
helpers round the exact value instead, as a Python f-string does, with
built-in expressions only: the double is split into two halves of at most 26
significant bits (Veltkamp's split), so products with a short multiplier are
exact and the sign of ``multiplier * x - k`` is decided without rounding error.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_SPLITTER = 134217729.0  # 2**27 + 1


def _let(value: Column, body) -> Column:
    """Evaluate ``value`` once and pass it to ``body``, keeping expression trees small."""
    return F.transform(F.array(value), body).getItem(0)


def _exact_sign(x: Column, multiplier: float, k: Column) -> Column:
    """A double with the sign of ``multiplier * x - k``, exact for x >= 0 and integer k."""
    def with_hi(hi):
        return (hi * F.lit(multiplier) - k.cast("double")) + (x - hi) * F.lit(multiplier)
    return _let(x * F.lit(_SPLITTER), lambda c: with_hi(c - (c - x)))


def scaled_round(x: Column, digits: int, half_even: bool) -> Column:
    """round(|x| * 10**digits) to an integer on the exact value of x; ties up or to even."""
    scale = 10 ** digits
    m = 2.0 * scale

    def from_r1(ax, r1):
        if not half_even:
            return r1
        tie = _exact_sign(ax, m, 2 * r1 - 1) == 0
        return F.when(tie & (r1 % 2 == 1), r1 - 1).otherwise(r1)

    def from_r0(ax, r0):
        # r is right when 2 s |x| lies in [2r - 1, 2r + 1).
        below = (_exact_sign(ax, m, 2 * r0 - 1) < 0).cast("long")
        above = (_exact_sign(ax, m, 2 * r0 + 1) >= 0).cast("long")
        return _let(r0 - below + above, lambda r1: from_r1(ax, r1))

    return _let(F.abs(x), lambda ax: _let(F.floor(ax * F.lit(float(scale)) + F.lit(0.5)).cast("long"),
                                          lambda r0: from_r0(ax, r0)))


def fixed(x: Column, digits: int, half_even: bool = True, grouping: bool = False) -> Column:
    """``x`` as text with exactly ``digits`` decimals, rounded on its exact value; NULL stays NULL."""
    scale = 10 ** digits

    def render(v, r):
        whole = (r / F.lit(scale)).cast("long") if digits else r
        whole_text = F.format_number(whole, 0) if grouping else whole.cast("string")
        text = whole_text if digits == 0 else F.concat(
            whole_text, F.lit("."), F.lpad((r % F.lit(scale)).cast("string"), digits, "0"))
        out = F.when(v < 0, F.concat(F.lit("-"), text)).otherwise(text)
        return F.when(v.isNull() | F.isnan(v), F.lit(None).cast("string")).otherwise(out)

    return _let(x.cast("double"), lambda v: render(v, scaled_round(v, digits, half_even)))


def percent(x: Column, digits: int = 1, half_even: bool = True) -> Column:
    """A fraction as a percentage with a '%' sign: 0.1607 -> '16.1%'."""
    return F.concat(fixed(x * F.lit(100.0), digits, half_even), F.lit("%"))


def rupees(amount: Column, currency: str = "INR") -> Column:
    """An integer amount with thousands separators: 440500 -> 'INR 440,500'."""
    return F.when(amount.isNull(), F.lit(None).cast("string")).otherwise(
        F.concat(F.lit(currency + " "), F.format_number(amount.cast("long"), 0)))
