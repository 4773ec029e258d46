"""What counts as a word, shared by the operators on texts.

A word is a run of characters other than the space and the control characters
tab to carriage return. ``bytes.split`` cuts UTF-8 text at exactly these.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"


def word_count(text) -> Column:
    """Words of a text; a null text has none."""
    return F.coalesce(F.regexp_count(F.col(text) if isinstance(text, str) else text, F.lit(WORD)), F.lit(0)).cast("long")


def text_bytes(text: str | None) -> bytes:
    """UTF-8 of a text; a null text is empty."""
    return text.encode("utf-8", "surrogatepass") if text else b""
