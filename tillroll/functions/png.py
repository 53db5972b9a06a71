"""Column expressions over encoded PNG bytes.

A PNG starts with an 8-byte signature followed by the IHDR chunk, whose first
fields are the big-endian width and height. Reading them from the header keeps
page sizes a native byte slice instead of an image decode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The 8-byte PNG file signature, as hex.
PNG_SIGNATURE_HEX = "89504E470D0A1A0A"
# Chunk type of the image header, as hex ("IHDR").
IHDR_HEX = "49484452"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def has_png_signature(content: Column | str) -> Column:
    """True when the bytes start with the PNG signature (NULL for NULL content)."""
    return F.substring(_col(content), 1, 8) == F.unhex(F.lit(PNG_SIGNATURE_HEX))


def has_png_header(content: Column | str) -> Column:
    """PNG signature, at least 24 bytes, and the IHDR chunk type at bytes 12-15."""
    content = _col(content)
    return (
        has_png_signature(content)
        & (F.length(content) >= 24)
        & (F.substring(content, 13, 4) == F.unhex(F.lit(IHDR_HEX)))
    )


def _uint32_at(content: Column, offset: int) -> Column:
    """Big-endian unsigned 32-bit integer at a 0-based byte offset."""
    return F.conv(F.hex(F.substring(content, offset + 1, 4)), 16, 10).cast("long")


def _as_int(v: Column) -> Column:
    return F.when(v <= F.lit(2147483647), v.cast("int"))


def png_width(content: Column | str) -> Column:
    """Width from bytes 16-19 for a signed PNG of at least 24 bytes, else NULL."""
    content = _col(content)
    ok = has_png_signature(content) & (F.length(content) >= 24)
    return F.when(ok, _as_int(_uint32_at(content, 16)))


def png_height(content: Column | str) -> Column:
    """Height from bytes 20-23 for a signed PNG of at least 24 bytes, else NULL."""
    content = _col(content)
    ok = has_png_signature(content) & (F.length(content) >= 24)
    return F.when(ok, _as_int(_uint32_at(content, 20)))
