"""Feature-vector fingerprint: the first 16 hex digits of SHA-256 over the vector's
values as little-endian IEEE-754 doubles (8 bytes each, in feature order).

Missing values (NULL or NaN) are encoded as -9999.0 and infinities as the largest
finite double of the same sign, so equal vectors give equal ids across runs.
The bytes are built on the JVM: ``doubleToLongBits`` gives the big-endian bit
pattern, ``reverseBytes`` turns it little-endian, and ``unhex`` of the
concatenated words gives the 8n-byte buffer that ``sha2`` hashes.
"""

from __future__ import annotations

import sys
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

MISSING_SENTINEL = -9999.0


def _clean(x: Column) -> Column:
    x = x.cast("double")
    return (
        F.when(x.isNull() | F.isnan(x), F.lit(MISSING_SENTINEL))
        .when(x == F.lit(float("inf")), F.lit(sys.float_info.max))
        .when(x == F.lit(float("-inf")), F.lit(-sys.float_info.max))
        .otherwise(x)
    )


def _le_hex_word(x: Column) -> Column:
    bits = F.reflect(F.lit("java.lang.Double"), F.lit("doubleToLongBits"), _clean(x)).cast("bigint")
    le = F.reflect(F.lit("java.lang.Long"), F.lit("reverseBytes"), bits).cast("bigint")
    return F.lpad(F.lower(F.hex(le)), 16, "0")


def feature_vector_id(values: Sequence[Column]) -> Column:
    """16-hex-digit fingerprint of the ordered feature values."""
    words = [_le_hex_word(v) for v in values]
    return F.substring(F.sha2(F.unhex(F.concat(*words)), 256), 1, 16)
