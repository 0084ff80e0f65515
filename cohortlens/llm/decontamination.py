"""Test items inside documents, by MinHash containment, in DataFrame operations alone.

An item is contained in a document if at least ``least`` of the item's different word
shingles occur there.  Comparing sketches of whole documents would miss short items in
long texts.  So only the items are sketched: the smallest hashes of an item's shingles
are a uniform sample of them, and the share found in a document estimates the containment.
Items are partitioned by size: an item of m shingles keeps as many hashes as may be missing
plus one, so that a document containing the item always holds one of them.  Documents that
hold one are then compared with the item shingle by shingle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.session import stored

# An item table up to this many shingles (some tens of MB) goes to every executor; a larger one is shuffled.
MOST_SHIPPED = 500_000
BLANKS = r"[\x20\x09-\x0D]+"


def contained_items(docs: DataFrame, items: DataFrame, words: int = 5, least: float = 0.8, id_col: str = "doc_id",
                    text_col: str = "text", item_col: str = "item_id") -> DataFrame:
    """``(row_hash, id, item, containment)`` for every item contained in a document.

    Texts are compared in lower case.  Items with fewer than ``words`` words have no
    shingle and are never found; null and blank texts hold nothing.  ``row_hash`` is that of
    ``row_hash(id_col, text_col)``: equal rows are judged once.
    """
    columns = [f"w{k}" for k in range(words)]
    shingles = _shingles(items.select(F.col(item_col).alias("item"), F.col(text_col).alias("text")), words).distinct()
    of_item = Window.partitionBy("item")
    shingles = stored(shingles.withColumn("m", F.count(F.lit(1)).over(of_item)))
    place = F.row_number().over(of_item.orderBy(F.xxhash64(*columns)))
    kept = F.floor(F.col("m") * (1 - least) + 1e-9) + 1
    sketches = stored(shingles.withColumn("place", place).where(F.col("place") <= kept).select(
        F.xxhash64(*columns).alias("hash")).distinct())
    ship = F.broadcast if shingles.count() <= MOST_SHIPPED else (lambda table: table)

    texts = docs.select(row_hash(id_col, text_col).alias("row_hash"), F.col(id_col).alias("id"),
                        F.col(text_col).alias("text"))
    hashes = _shingles(texts.select("row_hash", "text"), words).select("row_hash", F.xxhash64(*columns).alias("hash"))
    maybe = stored(hashes.join(ship(sketches), "hash").select("row_hash").distinct())
    full = _shingles(texts.join(maybe, "row_hash", "left_semi"), words)
    found = full.join(ship(shingles), columns).groupBy("row_hash", "id", "item", "m").agg(
        F.count_distinct(*columns).alias("held"))
    return found.select("row_hash", F.col("id").alias(id_col), F.col("item").alias(item_col),
                        (F.col("held") / F.col("m")).alias("containment")).where(F.col("containment") >= least)


def without_items(docs: DataFrame, items: DataFrame, **options) -> DataFrame:
    """``docs`` without the documents that contain an item."""
    found = stored(contained_items(docs, items, **options).select(F.col("row_hash").alias("_found")).distinct())
    mark = row_hash(options.get("id_col", "doc_id"), options.get("text_col", "text"))
    return docs.join(found, mark == F.col("_found"), "left_anti")


def row_hash(id_col: str, text_col: str) -> Column:
    return F.xxhash64(id_col, text_col)


def _shingles(rows: DataFrame, words: int) -> DataFrame:
    """``rows`` with ``text`` replaced by its runs of words, one per row, in columns w0, w1, ...

    The words stay in one array, and each run reads its own from there, so nothing is copied.
    """
    others = [c for c in rows.columns if c != "text"]
    split = F.array_remove(F.split(F.lower("text"), BLANKS), "")
    last = F.size("words") - words
    starts = rows.select(*others, split.alias("words")).select(
        *others, "words", F.explode(F.when(last >= 0, F.sequence(F.lit(0), last))).alias("at"))
    return starts.select(*others, *[F.col("words")[F.col("at") + k].alias(f"w{k}") for k in range(words)])
