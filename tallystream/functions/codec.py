"""Cell value codecs and the JSON layout of saved counters."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def long_from_bytes(value) -> Column:
    """An 8-byte big-endian two's-complement value as BIGINT; any other length gives null.

    ``conv`` to base -10 reads the 16 hex digits as a signed 64-bit number.  A
    4-byte value is never widened.
    """
    v = _col(value)
    return F.when(F.octet_length(v) == 8,
                  F.conv(F.hex(v), 16, -10).cast("bigint"))


def long_to_bytes(number) -> Column:
    """BIGINT (or INT) as 8 bytes big-endian two's complement; null stays null."""
    n = _col(number).cast("bigint")
    return F.unhex(F.lpad(F.hex(n), 16, "0"))


def utf8_bytes(text) -> Column:
    """The UTF-8 bytes of a string."""
    return F.encode(_col(text), "UTF-8")


_STATE_SCHEMA = "value BIGINT, txid BIGINT, prev BIGINT"


def state_to_json(value, txid, prev) -> Column:
    """One JSON object holding value, txid and prev, with prev written as JSON null.

    A store that can only write one string per key writes the value and the
    batch id of a counter together, so both change at once.
    """
    return F.to_json(F.struct(_col(value).alias("value"), _col(txid).alias("txid"),
                              _col(prev).alias("prev")),
                     {"ignoreNullFields": "false"})


def state_from_json(text) -> Column:
    """Inverse of :func:`state_to_json`: a struct of value, txid and prev."""
    return F.from_json(_col(text), _STATE_SCHEMA)
