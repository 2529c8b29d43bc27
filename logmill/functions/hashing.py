"""Keyed hashes from built-in functions, so that no value passes through Python."""

import hashlib

from pyspark.sql import Column
from pyspark.sql import functions as F

# The block size of SHA-256, and the inner and outer pads of RFC 2104.
_BLOCK_BYTES = 64
_PADS = (0x36, 0x5C)


def hmac_sha256(key: bytes, text: Column) -> Column:
    """The HMAC-SHA-256 of the text's UTF-8 bytes, in lower-case hex; null for null."""
    short_key = hashlib.sha256(key).digest() if len(key) > _BLOCK_BYTES else key
    block = short_key.ljust(_BLOCK_BYTES, b"\0")
    inner, outer = (F.lit(bytes(byte ^ pad for byte in block)) for pad in _PADS)
    inner_digest = F.unhex(F.sha2(F.concat(inner, text.cast("binary")), 256))
    return F.sha2(F.concat(outer, inner_digest), 256)
