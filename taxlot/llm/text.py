"""Text measures shared by the corpus operators, as built-in column functions.

White space is the ASCII blank and the characters 9 to 13; a word is a run of
anything else. Only A-Z are lower-cased, so letters of other scripts keep
their case.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SPACES = " \t\n\x0b\f\r"
SPACE_RUN = r"[\x20\x09-\x0D]+"
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def or_empty(text: Column | str) -> Column:
    """The text, with NULL read as empty."""
    return F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))


def lower_ascii(text: Column) -> Column:
    """Lower-case A-Z only.

    Pure ASCII text takes the fast byte-wise ``lower``; other text goes
    through ``translate``, which leaves letters such as É alone.
    """
    ascii_only = F.octet_length(text) == F.char_length(text)
    return F.when(ascii_only, F.lower(text)).otherwise(F.translate(text, UPPER, UPPER.lower()))


def words(text: Column) -> Column:
    """The words of a text as an array; NULL and blank texts have none."""
    trimmed = F.btrim(or_empty(text), F.lit(SPACES))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, SPACE_RUN))


def first_words(text: str, n: Column) -> Column:
    """The text up to the end of its ``n``-th word, white space between words unchanged."""
    # White space before the first word is a piece of its own.
    pieces = F.split(F.col(text), r"(?<=[\x20\x09-\x0D])(?=[^\x20\x09-\x0D])")
    indented = F.col(text).rlike(r"\A[\x20\x09-\x0D]").cast("int")
    return F.rtrim(F.array_join(F.slice(pieces, F.lit(1), (n + indented).cast("int")), ""), F.lit(SPACES))


def bind(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once per row.

    An expression used several times inside a lambda is evaluated again for
    each element; passing it as the single element of an array binds it.
    """
    return F.transform(F.array(value), body)[0]


def shingle_hashes(text: Column, size: int = 5) -> Column:
    """Distinct hashes of a text's runs of ``size`` words, ascending.

    Words are compared with A-Z lower-cased. A text with fewer words has one
    shingle, its whole sequence; a text without words has none. Hashes are
    64 bits wide.
    """
    def of(hashes: Column) -> Column:
        runs = F.transform(
            F.sequence(F.lit(1), F.greatest(F.size(hashes) - size + 1, F.lit(1))),
            lambda i: F.xxhash64(*[F.try_element_at(hashes, i + k) for k in range(size)]),
        )
        return F.when(F.size(hashes) == 0, F.array().cast("array<bigint>")).otherwise(F.array_sort(F.array_distinct(runs)))

    hashed = F.transform(words(lower_ascii(or_empty(text))), lambda w: F.xxhash64(w))
    return bind(hashed, of)


def row_keys(*columns: str) -> list[Column]:
    """Two 64-bit hashes that stand for a row's identity, never NULL.

    Rows equal in the given columns share the keys, so results joined back by
    them are the same for repeated rows.
    """
    cols = [F.col(c) for c in columns]
    marks = [c.isNull() for c in cols]
    return [
        F.xxhash64(*cols, *marks).alias("_k1"),
        F.xxhash64(F.lit("row"), *cols, *marks).alias("_k2"),
    ]
