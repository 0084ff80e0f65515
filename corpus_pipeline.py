"""From raw documents to token files: five steps, each over all that the one before kept.

``STAGES`` names the steps in order.  A step takes ``(spark, docs, root)``, where ``docs`` has
the columns of the documents table and ``root`` is the data folder with its other tables.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.llm.decontamination import without_items
from cohortlens.llm.mixing import mix_documents
from cohortlens.llm.near_duplicates import near_duplicate_components
from cohortlens.llm.quality import score_quality, train_quality
from cohortlens.llm.queries import table, weighted_targets, word_count
from cohortlens.llm.token_files import read_tokens, write_tokens
from cohortlens.session import shared_dir, stored


def row_key(docs: DataFrame) -> Column:
    """A hash of the whole row, never null, that only equal rows share."""
    return F.xxhash64(*docs.columns, *[F.col(c).isNull() for c in docs.columns])


def keep_good(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that the quality classifier does not reject."""
    weights = train_quality(table(spark, root, "documents"), table(spark, root, "labels"))
    return score_quality(docs, weights, name="_score").where("_score >= 0.3").drop("_score")


def keep_one_copy(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near copies: the one with the smallest id, if any has one."""
    keyed = docs.withColumn("_row", row_key(docs))
    found = near_duplicate_components(keyed, words=4, max_bits=4, id_col="_row")
    groups = found.groupBy("_row").agg(F.min("component").alias("component"), F.count(F.lit(1)).alias("n"))
    rows = stored(groups.join(keyed.select("_row", "doc_id").distinct(), "_row"))
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "_row")
    first = stored(rows.groupBy("component").agg(F.min(order).alias("first")).select("first._row"))
    extra = rows.join(first, "_row", "left_anti").select("_row")
    repeated = stored(rows.where("n > 1").join(first, "_row", "left_semi").select("_row"))
    kept = keyed.join(stored(extra.union(repeated)), "_row", "left_anti")
    if not repeated.isEmpty():                                      # equal rows share a key: one of them stays
        kept = kept.unionByName(keyed.join(repeated, "_row", "left_semi").dropDuplicates(["_row"]))
    return kept.select(docs.columns)


def keep_unleaked(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that contain no benchmark item."""
    return without_items(docs, table(spark, root, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents repeated or left out so that every source supplies its share of words."""
    keyed = docs.withColumn("_row", row_key(docs))
    sized = stored(keyed.select(F.col("_row").alias("id"), "source", word_count("text").alias("size")))
    return mix_documents(keyed, sized, weighted_targets(sized), id_col="_row").select(docs.columns)


def to_tokens(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token files of the mix, read back: each document's place and number of ids."""
    path = f"{shared_dir(spark)}/cohortlens/tokens/{uuid.uuid4().hex}"
    write_tokens(docs, path, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return read_tokens(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


STAGES = [
    ("quality", keep_good),
    ("near duplicates", keep_one_copy),
    ("decontamination", keep_unleaked),
    ("mix", mix_sources),
    ("tokens", to_tokens),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All steps over the documents table; each result is written once and read by the next."""
    docs = table(spark, root, "documents")
    for _, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, root))
    return STAGES[-1][1](spark, docs, root)
