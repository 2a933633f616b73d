"""Short stand-ins for rows of many or long values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def fingerprint(names: list[str]) -> Column:
    """SHA-256 of the columns ``names``, 32 bytes however long their values are.

    Rows that are equal in all columns share it, NULL being equal to NULL.  The lengths of all values are hashed
    before the values, so a character that moves from one column to the next changes it, as does NULL in place
    of an empty text.  No two different inputs of SHA-256 with one result are known.  For texts, whole numbers,
    decimals and dates, whose text tells their value exactly.
    """
    texts = [F.col(name).cast("string") for name in names]
    lengths = [F.coalesce(F.octet_length(text), F.lit(-1)).cast("string") for text in texts]
    return F.unhex(F.sha2(F.concat_ws("", F.concat_ws(",", *lengths), F.lit(";"), *texts), 256))
