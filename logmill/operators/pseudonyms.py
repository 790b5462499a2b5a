"""Lasting pseudonyms for hosts, so that an event table can be handed to others."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_BLOCK = 64  # bytes in a block of SHA-256


def keyed_hash(text: Column, secret: str) -> Column:
    """HMAC-SHA-256 of a text in lowercase hexadecimal, from built-in functions alone.

    Without the secret, the hash of a guessed text can't be computed.  The
    session's query plans hold values derived from the secret: keep them private.
    """
    key = secret.encode()
    key = (hashlib.sha256(key).digest() if len(key) > _BLOCK else key).ljust(_BLOCK, b"\0")
    inner, outer = (F.lit(bytearray(b ^ pad for b in key)) for pad in (0x36, 0x5C))
    return F.sha2(F.concat(outer, F.unhex(F.sha2(F.concat(inner, text.cast("binary")), 256))), 256)


def pseudonymous_events(clean: DataFrame, secret: str) -> DataFrame:
    """The clean table with ``visitor`` in place of ``host`` and endpoints cut before their query string.

    Equal hosts have equal visitors wherever the same secret is used; host ``''`` stays ``''``.
    """
    if not secret:
        raise ValueError("pseudonyms need a secret")
    visitor = F.when(F.col("host") == "", F.lit("")).otherwise(keyed_hash(F.col("host"), secret))
    endpoint = F.substring_index("endpoint", "?", 1)
    return clean.select(
        visitor.alias("visitor"), "status", "content_size", "method", endpoint.alias("endpoint"), "protocol", "time"
    )
