"""Small column and storage helpers that the corpus operators share."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradescope.sources.dataset import fresh_folder, remove_own_output, shared_folder, shuffles_removed, written

# ASCII white space: space, tab, line feed, vertical tab, form feed, carriage return.
SPACE = r"\x20\x09-\x0D"
# Everything in ASCII but digits and letters; runs of other characters are words.
NOT_WORD = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
KELVIN_SIGN, OTHER_SIGN = "K", "Ω"


def whole_text(text: str | Column) -> Column:
    """The text, empty where it is null."""
    return F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))


def count_words(text: Column) -> Column:
    """Number of runs of characters other than white space."""
    return F.regexp_count(text, F.lit(f"[^{SPACE}]+")).cast("long")


def words_of(text: Column) -> Column:
    """The text's words (runs of digits, letters and non-ASCII characters) in order, lower-cased.

    The Kelvin sign is the one other character whose lower case is an ASCII
    letter; it is replaced first, so that ASCII words only come from ASCII text.
    """
    cleaned = F.lower(F.replace(text, F.lit(KELVIN_SIGN), F.lit(OTHER_SIGN)))
    return F.array_remove(F.split(cleaned, NOT_WORD), "")


def unused_name(df: DataFrame, name: str) -> str:
    """The name, with underscores added until no column of the table has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def parked(df: DataFrame) -> DataFrame:
    """Checkpoint a small table in the shared folder: computed once, safe when executors are lost."""
    shared_folder(df.sparkSession)
    with shuffles_removed(df.sparkSession):
        return df.checkpoint()


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write a large table to a fresh folder of the shared work folder and read it back."""
    return written(df, fresh_folder(df.sparkSession, purpose))


@contextmanager
def briefly_stored(df: DataFrame, purpose: str) -> Iterator[DataFrame]:
    """As `stored`, but the table is removed at the end of the block.

    What the block makes of the table must be stored or parked before that.
    """
    folder = fresh_folder(df.sparkSession, purpose)
    try:
        yield written(df, folder)
    finally:
        remove_own_output(df.sparkSession, folder)
