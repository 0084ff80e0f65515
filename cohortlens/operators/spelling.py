"""Pairs of texts one edit apart, found through deletion neighbourhoods.

An edit inserts, deletes or replaces one character or swaps two neighbouring ones.  Two
texts one edit apart always have a common neighbour among themselves and what is left of them after taking out
one character, so equal neighbours are joined instead of comparing all pairs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def deletion_keys(text: str, *within: str) -> Column:
    """Hashes of a text and of all it becomes by one deletion, together with the columns ``within``."""
    places = F.sequence(F.lit(0), F.char_length(text))
    return F.array_distinct(F.transform(places, lambda i: F.xxhash64(*within, F.concat(
        F.substring(F.col(text), F.lit(1), i - 1), F.substring(F.col(text), i + 1, F.char_length(text))))))


def one_edit_apart(a: str, b: str) -> Column:
    """Whether exactly one insertion, deletion, replacement or swap of neighbours turns ``a`` into ``b``."""
    a, b = F.col(a), F.col(b)

    def swapped(i: Column) -> Column:
        return F.concat(F.substring(a, F.lit(1), i - 1), F.substring(a, i + 1, F.lit(1)), F.substring(a, i, F.lit(1)),
                        F.substring(a, i + 2, F.char_length(a))) == b

    swap = (F.levenshtein(a, b) == 2) & (F.char_length(a) == F.char_length(b)) & F.exists(
        F.sequence(F.lit(1), F.greatest(F.char_length(a) - 1, F.lit(1))), swapped)
    return (F.levenshtein(a, b) == 1) | swap


def misspelt_pairs(names: DataFrame, text: str, within: list[str]) -> DataFrame:
    """``(within, text, other)``: texts one edit apart that agree in the columns ``within``, each pair in both orders."""
    keyed = names.select(*within, text).distinct().withColumn("_key", F.explode(deletion_keys(text, *within)))
    others = keyed.select("_key", F.col(text).alias("other"), *[F.col(c).alias(f"_{c}") for c in within])
    pairs = keyed.join(others, "_key").where(F.col(text) != F.col("other"))
    for column in within:
        pairs = pairs.where(F.col(column) == F.col(f"_{column}"))
    return pairs.select(*within, text, "other").distinct().where(one_edit_apart(text, "other"))
