"""Text helpers for object keys and file paths."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ends_with_exact(col: Column | str, suffix: str) -> Column:
    """Case-sensitive suffix test; null stays null."""
    return _col(col).endswith(F.lit(suffix))


def decode_object_key(col: Column | str) -> Column:
    """Decode a key as object-created notifications announce it.

    ``+`` is a space and ``%XX`` sequences are UTF-8 bytes. A key that is not
    validly encoded is kept as announced.
    """
    c = _col(col)
    return F.coalesce(F.try_url_decode(c), c)


def decode_path_uri(col: Column | str) -> Column:
    """Decode a file URI path, where only ``%XX`` sequences are escapes.

    A literal ``+`` in a file name must survive, so it is protected before the
    form decoding that would turn it into a space.
    """
    c = _col(col)
    return F.coalesce(F.try_url_decode(F.replace(c, F.lit("+"), F.lit("%2B"))), c)
