"""Word columns shared by the text operators, built from JVM-side functions only."""

from __future__ import annotations

import string

from pyspark.sql import Column, Window
from pyspark.sql import functions as F

# Everything between words made of a-z, 0-9 and any character beyond ASCII.
SYMBOL_GAP = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# ASCII white space.
SPACE_GAP = r"[\x20\x09-\x0D]+"


def fold_case(text: Column) -> Column:
    """Lower-case A to Z only; every other character, and so the length, stays."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def split_words(text: Column, gap: str = SYMBOL_GAP) -> Column:
    """The words of ``text`` in order, split at ``gap``; null text has none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), gap), "")


def running_end(length: Column | str, keys: list[str], order: str) -> Column:
    """Where the piece at ``order`` ends when the pieces of a text, ``length`` long each, follow
    one another. A text that stands on several rows has each piece as often; it counts once."""
    pieces = Window.partitionBy(*keys).orderBy(order)
    copies = F.count(F.lit(1)).over(pieces.rangeBetween(Window.currentRow, Window.currentRow))
    return (F.sum(length).over(pieces) / copies).cast("bigint")
