"""Which pages to leave out by their address: rules first, a trained model for the rest."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.llm import logistic
from cohortlens.llm.pages import host_of, path_of
from cohortlens.llm.text import hash_words, slices


def address_features(addresses: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashed runs of 3 to 5 characters of each ``host path``, digits taken as one digit."""
    text = pc.replace_substring_regex(pc.fill_null(addresses, ""), r"[0-9]+", "0")
    sizes = pc.utf8_length(text).to_numpy(zero_copy_only=False)
    rows, keys = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
    for length in (3, 4, 5):
        for place in range(max(0, int(sizes.max(initial=0)) - length + 1)):
            row = np.flatnonzero(sizes >= place + length)
            rows.append(row)
            keys.append(hash_words(pc.utf8_slice_codeunits(text.take(pa.array(row)), place, place + length)))
    row = np.concatenate(rows)
    order = np.argsort(row, kind="stable")
    return logistic.distinct_features(np.concatenate(keys)[order], np.searchsorted(row[order], np.arange(len(text) + 1)))


def address(url: str | Column) -> Column:
    """``host path`` between blanks, so that runs of characters see where each starts and ends."""
    return F.concat(F.lit(" "), host_of(url), F.lit(" "), path_of(url), F.lit(" "))


def train_urls(examples: DataFrame) -> np.ndarray:
    """Weights from a small table ``(url, label)``; label 1 is unwanted."""
    return logistic.fit(examples.select(F.col("url").alias("key"), address("url").alias("text"), "label"),
                        address_features, epochs=10, shards=1)


def fitting_rule(host: Column, path: Column, rules: list[tuple[str, str]]) -> tuple[Column, Column]:
    """Rule and verdict of the longest rule that fits, null if none does.

    A rule ``("allow", "example.org/en/")`` fits pages of its host and all subdomains whose path starts
    with what follows the host.
    """
    rule = verdict = F.lit(None).cast("string")
    for kind, pattern in sorted(rules, key=lambda r: len(r[1])):              # later, longer rules take over
        name, slash, rest = pattern.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(slash + rest)
        rule, verdict = F.when(fits, F.lit(pattern)).otherwise(rule), F.when(fits, F.lit(kind)).otherwise(verdict)
    return rule, verdict


def judge_urls(pages: DataFrame, weights: np.ndarray, rules: list[tuple[str, str]], least: float = 0.6,
               id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """``(id, host, path, rule, verdict, score)`` per page.

    ``verdict`` is ``allow`` or ``block``: that of the longest fitting rule, else ``block`` if the
    model's chance of an unwanted page, ``score``, is at least ``least``; that is above one half, so
    that an address without a clear sign stays.  Pages without an address
    have empty host and path and fit no rule; the model finds no sign in them, so they stay.
    """
    model = pages.sparkSession.sparkContext.broadcast(weights)
    kind = pages.schema[id_col].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "address", 1 << 20):
            found = logistic.scores(model.value, address_features(batch.column("address")))
            yield batch.drop_columns(["address"]).append_column("score", pa.array(found))

    rows = pages.select(F.col(id_col).alias("id"), host_of(url_col).alias("host"), path_of(url_col).alias("path"),
                        address(url_col).alias("address"))
    scored = rows.mapInArrow(run, f"id {kind}, host string, path string, score double")
    rule, verdict = fitting_rule(F.col("host"), F.col("path"), rules)
    judged = F.when(F.col("score") >= least, F.lit("block")).otherwise(F.lit("allow"))
    return scored.select(F.col("id").alias(id_col), "host", "path", rule.alias("rule"),
                         F.coalesce(verdict, judged).alias("verdict"), "score")
