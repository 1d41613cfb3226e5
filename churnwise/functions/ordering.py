"""Sort keys that let "latest record wins" run as a hash aggregate.

``latest_key(ts, id)`` packs a timestamp and a bigint tie-breaker into one
DECIMAL(38,0) that orders exactly like the pair (ts, id).  ``max_by(value,
latest_key(...))`` then keeps fixed-width aggregation buffers, so Spark plans
a hash aggregate with map-side combining instead of a sort aggregate.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_DEC = "decimal(38,0)"
_SHIFT = "9223372036854775808"     # 2^63: makes any bigint non-negative
_SCALE = "100000000000000000000"   # 10^20 > 2^64


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def latest_key(ts, tie) -> Column:
    """Monotone in (ts, tie): micros * 10^20 + (tie + 2^63)."""
    micros = F.unix_micros(_col(ts)).cast(_DEC)
    scale = F.expr(f"CAST({_SCALE} AS {_DEC})")
    shift = F.expr(f"CAST({_SHIFT} AS {_DEC})")
    return micros * scale + (_col(tie).cast(_DEC) + shift)
