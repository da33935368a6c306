"""Six-decimal text of a double, rounded half-up from its exact binary value.

Java's ``%f`` (and therefore ``format_string``) rounds the *shortest* decimal
that identifies a double, so ``5e-7`` (really 4.99999999999999977e-7) prints
as ``0.000001``.  Readings must instead round the exact value, and the result
must not depend on the JVM locale.  Everything here is plain double and
integer arithmetic inside Catalyst expressions, so it stays in whole-stage
codegen:

* the integer part ``floor(|x|)`` and the fraction ``|x| - floor(|x|)`` are
  both exact for ``|x| < 2**53``;
* ``fraction * 1e6`` is computed together with its exact rounding error
  (Dekker's two-product with a Veltkamp split), so the half-up decision
  compares two exact doubles;
* doubles at or above ``2**53`` are integers and are printed exactly up to
  ``2**116`` through a decimal of the two exact halves ``hi * 2**62 + lo``, and
  beyond as groups of nine digits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_TWO_53 = float(2**53)
_TWO_62 = float(2**62)
_TWO_116 = float(2**116)
_TWO_M21 = 2.0**-21  # below this a fraction times 1e6 is < 0.477, so it rounds to 0
_SPLITTER = float(2**27 + 1)  # Veltkamp splitter for 53-bit doubles
_SCALE = 1_000_000.0


def _lit(v: float) -> Column:
    return F.lit(v).cast("double")


def is_negative(x: Column) -> Column:
    """True for negative numbers and for negative zero."""
    return F.when(x < 0, F.lit(True)).when(
        x == 0, F.startswith(x.cast("string"), F.lit("-"))
    ).otherwise(F.lit(False))


def _huge_integer_text(a: Column) -> Column:
    """All digits of a finite double of at least 2**116, which no decimal type holds.

    The double is a 54-bit integer times a power of two.  The integer is kept
    as groups of nine digits, lowest first, and doubled up to 20 times a step.
    """
    twos = F.when(a < _lit(float("inf")), F.floor(F.log2(a)) - 53).otherwise(F.lit(0)).cast("int")
    whole = (a / F.pow(_lit(2.0), twos)).cast("bigint")
    group = F.lit(10**9).cast("bigint")
    start = F.array(whole % group, F.floor(whole / group).cast("bigint"))

    def times(groups: Column, factor: Column) -> Column:
        state = F.struct(F.lit(0).cast("bigint").alias("carry"), F.array().cast("array<bigint>").alias("done"))
        return F.aggregate(
            groups,
            state,
            lambda s, g: F.struct(
                F.floor((g * factor + s["carry"]) / group).cast("bigint").alias("carry"),
                F.concat(s["done"], F.array((g * factor + s["carry"]) % group)).alias("done"),
            ),
            lambda s: F.concat(s["done"], F.array(s["carry"])),
        )

    steps = F.transform(F.sequence(F.lit(0), F.floor(twos / 20).cast("int")), lambda i: F.least(F.lit(20), twos - 20 * i))
    groups = F.aggregate(steps, start, lambda g, step: times(g, F.pow(_lit(2.0), step).cast("bigint")))
    digits = F.array_join(F.transform(F.reverse(groups), lambda g: F.lpad(g.cast("string"), 9, "0")), "")
    return F.regexp_replace(digits, "^0+", "")


def six_decimal_text(x: Column) -> Column:
    """Render a double column as plain text with exactly six decimals.

    Ties round away from zero (half-up on the magnitude); negative values,
    including ``-0.0`` and negatives that round to zero, keep a leading
    ``-``.  NaN and infinities render as ``NaN``, ``Infinity`` and
    ``-Infinity``.  Null stays null.
    """
    a = F.abs(x)
    ip = F.floor(a)  # exact; bigint for a < 2**53
    frac = a - ip.cast("double")
    p = frac * _lit(_SCALE)
    t = frac * _lit(_SPLITTER)
    hi = t - (t - frac)
    lo = frac - hi
    err = (hi * _lit(_SCALE) - p) + lo * _lit(_SCALE)  # exact(frac*1e6) - p
    p_floor = F.floor(p)
    rem = p - p_floor.cast("double")
    up = (rem - _lit(0.5)) >= -err
    r = F.when(frac < _lit(_TWO_M21), F.lit(0).cast("bigint")).otherwise(
        p_floor + F.when(up, F.lit(1)).otherwise(F.lit(0))
    )
    carry = F.when(r >= F.lit(1_000_000), F.lit(1)).otherwise(F.lit(0))
    int_part = (ip + carry).cast("string")
    frac_part = F.lpad((r - carry * F.lit(1_000_000)).cast("string"), 6, "0")
    small = F.concat(int_part, F.lit("."), frac_part)

    # Exact integers from 2**53 up to 2**116: a = hi * 2**62 + lo, both exact.
    big_hi = F.floor(a / _lit(_TWO_62))
    big_lo = (a - big_hi.cast("double") * _lit(_TWO_62)).cast("bigint")
    big = F.concat(
        (big_hi.cast("decimal(38,0)") * F.lit(2**62).cast("decimal(38,0)")
         + big_lo.cast("decimal(38,0)")).cast("string"),
        F.lit(".000000"),
    )
    magnitude = (
        F.when(a < _lit(_TWO_53), small)
        .when(a < _lit(_TWO_116), big)
        .otherwise(F.concat(_huge_integer_text(a), F.lit(".000000")))
    )
    sign = F.when(is_negative(x), F.lit("-")).otherwise(F.lit(""))
    return (
        F.when(x.isNull(), F.lit(None).cast("string"))
        .when(F.isnan(x), F.lit("NaN"))
        .when(a == _lit(float("inf")), F.concat(sign, F.lit("Infinity")))
        .otherwise(F.concat(sign, magnitude))
    )


def with_six_decimal_text(df: DataFrame, source: str, target: str) -> DataFrame:
    """Add ``target``, the :func:`six_decimal_text` of column ``source``.

    Same result as the column function, staged over a few projections so
    every intermediate value is computed once per row: inside the branches
    of one large conditional expression Spark cannot share repeated
    subexpressions, and the generated code grows with every reference.
    Use this form on large inputs.
    """
    x = F.col(source)
    helpers = ["_dt_a", "_dt_ip", "_dt_f", "_dt_p", "_dt_hi", "_dt_r"]
    # Finite magnitudes below 2**53; anything else (NaN, infinities, huge,
    # null) is replaced by 0 here and rendered by the last step instead.
    staged = df.withColumn(
        "_dt_a", F.when(F.abs(x) < _lit(_TWO_53), F.abs(x)).otherwise(_lit(0.0))
    )
    a = F.col("_dt_a")
    staged = staged.withColumn("_dt_ip", F.floor(a)).withColumn("_dt_f", a - F.floor(a).cast("double"))
    f = F.col("_dt_f")
    t = f * _lit(_SPLITTER)
    staged = staged.withColumns({"_dt_p": f * _lit(_SCALE), "_dt_hi": t - (t - f)})
    p, hi = F.col("_dt_p"), F.col("_dt_hi")
    err = (hi * _lit(_SCALE) - p) + (f - hi) * _lit(_SCALE)
    up = (p - F.floor(p).cast("double") - _lit(0.5)) >= -err
    staged = staged.withColumn(
        "_dt_r",
        F.when(f < _lit(_TWO_M21), F.lit(0).cast("bigint")).otherwise(
            F.floor(p) + F.when(up, F.lit(1)).otherwise(F.lit(0))
        ),
    )
    r = F.col("_dt_r")
    carry = F.when(r >= F.lit(1_000_000), F.lit(1)).otherwise(F.lit(0))
    small = F.concat(
        (F.col("_dt_ip") + carry).cast("string"),
        F.lit("."),
        F.lpad((r - carry * F.lit(1_000_000)).cast("string"), 6, "0"),
    )
    sign = F.when(is_negative(x), F.lit("-")).otherwise(F.lit(""))
    text = (
        F.when(x.isNull(), F.lit(None).cast("string"))
        .when(F.abs(x) < _lit(_TWO_53), F.concat(sign, small))
        .otherwise(six_decimal_text(x))
    )
    return staged.withColumn(target, text).drop(*helpers)
