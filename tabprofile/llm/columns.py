"""Expressions and small helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabprofile.session import shared_folder

# What separates words: space, tab, line feed, vertical tab, form feed, carriage return.
WORD_SPACE = r"[\x20\x09-\x0D]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def lower_ascii(text: Column) -> Column:
    """Lower-case A to Z and leave every other character as it is."""
    return F.translate(text, UPPER, LOWER)


def words(text: Column) -> Column:
    """The words of a text; an empty array for null and for texts without words."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), WORD_SPACE), "")


def free_name(df: DataFrame, name: str) -> str:
    """A column name that ``df`` doesn't have yet, whatever the case of its names."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = "_" + name
    return name


def unit_hash(*parts: Column) -> Column:
    """A number in [0, 1) fixed by the given values: the same in every run and partition."""
    return F.shiftrightunsigned(F.xxhash64(*parts), 11) / F.lit(float(2**53))


def checkpointed(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and go on from those files.

    Later steps then neither repeat the work nor depend on any single executor.
    """
    shared_folder(df.sparkSession)
    return df.checkpoint()
