"""Order-preserving packing of two 32-bit integers into one 64-bit key.

``min`` over a packed key picks the least (high, low) pair in one hash
aggregate. A struct ``min`` would do the same but forces a sort-based
aggregate, since struct buffers are not mutable in place.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_LOW = 4294967295  # the low 32 bits
_BIAS = 2147483648  # 2**31, maps the signed low half onto [0, 2**32)


def pack(high: Column, low: Column) -> Column:
    """A bigint ordered like the pair (high, low) of two ints."""
    return F.shiftleft(high.cast("long"), 32).bitwiseOR(low.cast("long") + F.lit(_BIAS))


def high_of(key: Column) -> Column:
    """The first int of a packed pair."""
    return F.shiftright(key, 32)


def low_of(key: Column) -> Column:
    """The second int of a packed pair."""
    return (key.bitwiseAND(F.lit(_LOW)) - F.lit(_BIAS)).cast("int")
