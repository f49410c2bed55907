"""What the corpus operators share: words and the identity of document rows."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Words are runs of characters other than the six ASCII white-space characters.
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """The number of words; 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def document_key() -> Column:
    """Tells document rows apart by id and text; rows with both equal share a key."""
    return F.xxhash64("doc_id", "text")
