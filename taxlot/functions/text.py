"""Text normalisation for keys, codes and names, as JVM-side Column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def normalize_name(col: Column | str) -> Column:
    """Upper-case, drop surrounding blanks and collapse inner runs of blanks.

    Used for owner names, cities and addresses, so that case and spacing
    differences never split one name into two. Accented letters are kept.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(F.trim(F.upper(c)), " {2,}", " ")


def trimmed(col: Column | str) -> Column:
    """The text without surrounding blanks."""
    c = F.col(col) if isinstance(col, str) else col
    return F.trim(c)


def ascii_int(col: Column | str, max_digits: int | None = None) -> Column:
    """The text as a bigint when, trimmed of blanks, it is only ASCII digits (at most ``max_digits``); else NULL."""
    t = trimmed(col)
    digits = f"{{1,{max_digits}}}" if max_digits else "+"
    return F.when(t.rlike(rf"\A[0-9]{digits}\z"), t.try_cast("bigint"))


def code_prefix(col: Column | str, n: int) -> Column:
    """The first ``n`` characters, such as the 5-digit ZIP of a ZIP+4."""
    c = F.col(col) if isinstance(col, str) else col
    return F.substring(c, 1, n)


def zero_pad(col: Column | str, width: int) -> Column:
    """Left-pad with '0' to ``width``; longer values are cut to their first ``width``."""
    c = F.col(col) if isinstance(col, str) else col
    return F.lpad(c, width, "0")


def pad_if_numeric(col: Column | str, width: int) -> Column:
    """Left-pad with '0' only values of 1 to ``width - 1`` ASCII digits ('5' -> '005', '5A' stays)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.rlike(f"^[0-9]{{1,{width - 1}}}$"), F.lpad(c, width, "0")).otherwise(c)


def composite_key(*cols: Column | str, sep: str = "") -> Column:
    """Concatenate parts; NULL when any part is NULL (unlike ``concat_ws``)."""
    parts = [F.col(c) if isinstance(c, str) else c for c in cols]
    if sep:
        joined = []
        for i, p in enumerate(parts):
            if i:
                joined.append(F.lit(sep))
            joined.append(p)
        parts = joined
    return F.concat(*parts)


def ledger_parcel_key(book_map_item: Column | str, split: Column | str) -> Column:
    """A ledger record's parcel key: its 8-character key then its split letter, blanks removed."""
    k = F.col(book_map_item) if isinstance(book_map_item, str) else book_map_item
    s = F.col(split) if isinstance(split, str) else split
    return F.concat(k, F.replace(s, F.lit(" "), F.lit("")))
