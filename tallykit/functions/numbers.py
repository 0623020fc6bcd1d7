"""Numeric literal parsing, Python-style rounding and GCD."""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from tallykit.functions.text import strip_ws

# Python workers receive this module's functions by value, so executors need
# numpy and pyarrow but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Integer literal: optional sign and ASCII digits.
INTEGER_LITERAL = r"^[+-]?[0-9]+$"
# Decimal number: optional sign, digits with an optional fraction, or a bare fraction.
DECIMAL_LITERAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_int32(c: Column | str) -> Column:
    """INT of a trimmed integer literal within 32-bit range, else null.

    Spark's string-to-integer cast takes an optional sign and ASCII digits
    ('123.0', '1e3', '0x1F' and overflow give null), but also skips control
    characters around them, which the character check rejects.
    """
    return _integer(c, "int")


def parse_int64(c: Column | str) -> Column:
    """BIGINT of a trimmed integer literal within 64-bit range, else null."""
    return _integer(c, "bigint")


def _integer(c: Column | str, kind: str) -> Column:
    s = strip_ws(_col(c))
    return F.when(F.translate(s, "0123456789+-", "") == F.lit(""), s.try_cast(kind))


# Characters a decimal number may contain.
DECIMAL_CHARS = "0123456789.+-"


def parse_decimal(c: Column | str) -> Column:
    """DOUBLE of a trimmed decimal number, else null ('NA', '', 'x', '1e3' are null).

    Text made only of digits, sign and point that Spark's double cast accepts
    is exactly a decimal literal; the character check drops exponents,
    'NaN', 'Infinity' and type suffixes without a regex.
    """
    s = strip_ws(_col(c))
    return F.when(F.translate(s, DECIMAL_CHARS, "") == F.lit(""), s.try_cast("double"))


def round_half_even(c: Column | str, digits: int = 2) -> Column:
    """Round like Python's ``round(x, digits)``.

    Python rounds the exact binary value of the double, ties to even, so
    3.125 gives 3.12 and 2.675 (really 2.67499...) gives 2.67.  Spark's
    ``round`` and ``bround`` round the decimal text instead.  ``format_number``
    with an explicit pattern uses Java's half-even rounding on the exact
    binary value, which matches Python; NaN and infinities pass through.
    """
    x = _col(c)
    pattern = "0." + "0" * digits if digits > 0 else "0"
    rounded = F.call_function("format_number", x, F.lit(pattern)).cast("double")
    return F.when(F.isnan(x) | (F.abs(x) == F.lit(float("inf"))), x).otherwise(rounded)


def _gcd_arrays(a: pa.Array, b: pa.Array) -> pa.Array:
    mask = pc.or_(pc.is_null(a), pc.is_null(b))
    x = pc.fill_null(a, 0).to_numpy(zero_copy_only=False).astype(np.int64)
    y = pc.fill_null(b, 0).to_numpy(zero_copy_only=False).astype(np.int64)
    g = np.gcd(x, y)
    if (g < 0).any():
        raise ArithmeticError("gcd overflows 64 bits (an input is -2^63)")
    return pa.array(g, type=pa.int64(), mask=mask.to_numpy(zero_copy_only=False))


@F.arrow_udf(LongType())
def gcd(a: pa.Array, b: pa.Array) -> pa.Array:
    """Non-negative greatest common divisor of two BIGINT columns.

    Works on Arrow batches with NumPy, so 64-bit values stay exact (a pandas
    batch holding a null would turn them into floats).  gcd(x, 0) = |x|,
    gcd(0, 0) = 0, and a null on either side gives null.
    """
    return _gcd_arrays(a, b)


@F.arrow_udf(LongType())
def gcd_of_list(values: pa.Array) -> pa.Array:
    """GCD of every element of an ARRAY<BIGINT> (nulls inside are skipped).

    Used on short lists of partial results, never on a whole raw group.
    """
    out = []
    for items in values.to_pylist():
        if items is None:
            out.append(None)
            continue
        arr = np.array([v for v in items if v is not None], dtype=np.int64)
        g = int(np.gcd.reduce(arr)) if arr.size else None
        if g is not None and g < 0:
            raise ArithmeticError("gcd overflows 64 bits (an input is -2^63)")
        out.append(g)
    return pa.array(out, type=pa.int64())
