"""The operators applied to the tables of a data folder, one function of ``(spark, root)`` each."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.llm.boilerplate import drop_boilerplate
from cohortlens.llm.decontamination import contained_items
from cohortlens.llm.jaccard import similar_components
from cohortlens.llm.language import detect_language, train_language
from cohortlens.llm.lexical import ranked_documents
from cohortlens.llm.mixing import mix, ranked, source_targets
from cohortlens.llm.near_duplicates import near_duplicate_components
from cohortlens.llm.neighbours import nearest
from cohortlens.llm.quality import score_quality, train_quality
from cohortlens.llm.repeated_passages import drop_repeated_passages
from cohortlens.llm.text import WORD_PATTERN
from cohortlens.llm.token_files import read_tokens, write_tokens
from cohortlens.llm.whitening import fit_whitening, identity_error, usable_vectors, whiten
from cohortlens.session import shared_dir, stored

def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def fold(column: str, folds: int) -> Column:
    """A fixed fold number of each id, to hold documents out of training."""
    return F.crc32(F.col(column).cast("string")) % folds


def held_out(column: str, folds: int, number: int) -> Column:
    """Whether a row is kept from training: those of one fold, and those without an id."""
    return F.coalesce(fold(column, folds) == number, F.lit(True)).alias("held_out")


def word_count(text: str) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def mixed_sources(spark: SparkSession, root: str) -> DataFrame:
    """How many words of every document a mix takes whose sources weigh 1, 2, 3, 1, 2, 3, ... by name."""
    sized = stored(table(spark, root, "documents").select(
        F.col("doc_id").alias("id"), "source", word_count("text").alias("size")))
    targets = weighted_targets(sized)
    return mix(sized, targets).select(F.col("id").alias("doc_id"), "source", "size", "source_size", "target",
                                      (F.col("size") * F.col("copies")).alias("taken"))


def weighted_targets(sized: DataFrame) -> DataFrame:
    """Targets of the sources of ``(id, source, size)`` rows, weighing 1, 2, 3 in turn in the order of their names."""
    sizes = sized.groupBy("source").agg(F.sum("size").alias("size"))
    return stored(source_targets(stored(ranked(sizes, "source").withColumn("weight", F.col("rank") % 3 + 1))))


def document_language(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document, learnt from three quarters of the labelled ones."""
    docs = table(spark, root, "documents").select("doc_id", "text", "lang")
    model = train_language(docs.where(fold("doc_id", 4) != 2))
    return detect_language(docs, model).select(
        "doc_id", held_out("doc_id", 4, 2), "lang_pred", "score")


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Every document's SimHash fingerprint and the smallest id among its near copies."""
    found = near_duplicate_components(table(spark, root, "documents"), words=4, max_bits=4)
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
                        F.col("component").alias("component_id"))


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest vectors of every 20th one."""
    vectors = table(spark, root, "embeddings")
    return nearest(vectors, vectors.where("vec_id % 20 = 0"), k=20)


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Words of every document, how many lie in repeated runs of 35 words, and a digest of the rest."""
    kept = drop_repeated_passages(table(spark, root, "documents"), length=35)
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Documents that contain a benchmark item, with the share of the item's shingles they hold."""
    return contained_items(table(spark, root, "documents"), table(spark, root, "benchmark")).drop("row_hash")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every document, learnt from four fifths of the labelled ones."""
    docs = table(spark, root, "documents").select("doc_id", "text")
    weights = train_quality(docs, table(spark, root, "labels"), usable=fold("doc_id", 5) != 0)
    return score_quality(docs, weights).select(
        "doc_id", held_out("doc_id", 5, 0), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def token_files(spark: SparkSession, root: str) -> DataFrame:
    """Every document's token ids, written to binary files and read back: place, number and checksum."""
    path = f"{shared_dir(spark)}/cohortlens/tokens/{uuid.uuid4().hex}"
    write_tokens(table(spark, root, "documents"), path, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return read_tokens(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def page_boilerplate(spark: SparkSession, root: str) -> DataFrame:
    """Text of every page without the lines that most pages of its host share."""
    return drop_boilerplate(table(spark, root, "pages"))


def ranked_search(spark: SparkSession, root: str) -> DataFrame:
    """The ten documents that match each benchmark item best by its terms."""
    return ranked_documents(table(spark, root, "documents"), table(spark, root, "benchmark"), k=10)


def whitened_vectors(spark: SparkSession, root: str) -> DataFrame:
    """First eight whitened coordinates of every vector, taken in steps of 1/1024, and how far it lies from the mean.

    ``deviation`` is the squared distance from the mean times the squared number of vectors, in whole numbers;
    beyond the range of a long the query fails instead of rounding.
    """
    rows = usable_vectors(table(spark, root, "embeddings"), "embedding").select("vec_id", F.transform(
        "embedding", lambda c: F.floor(1024 * c.cast("double")) + 100_000).alias("embedding"))
    model = fit_whitening(rows)
    if model is None:
        return spark.createDataFrame([], "vec_id long, component int, n long, deviation long, whitened double, "
                                         "explained double, identity_error double")
    found = stored(whiten(rows, model, components=8))
    error = identity_error(found)
    sums = found.select(F.posexplode("embedding").alias("place", "x")).groupBy("place").agg(F.sum("x")).orderBy("place")
    apart = F.zip_with("embedding", F.array(*[F.lit(s).cast("long") for _, s in sums.collect()]),
                       lambda x, s: model.count * x - s)
    far = F.aggregate(apart, F.lit(0).cast("long"), lambda total, a: total + a * a)
    shares = F.array(*[F.lit(float(v / (model.total or 1))) for v in model.variances[:8]])
    return found.select("vec_id", far.alias("deviation"), F.posexplode("whitened").alias("place", "whitened")).select(
        "vec_id", (F.col("place") + 1).alias("component"), F.lit(model.count).cast("long").alias("n"), "deviation",
        "whitened", shares[F.col("place")].alias("explained"), F.lit(error).cast("double").alias("identity_error"))


def similar_texts(spark: SparkSession, root: str) -> DataFrame:
    """Number of different word runs of every document, and the smallest id among the documents that share most of them."""
    return similar_components(table(spark, root, "documents"), words=4, percent=85).withColumnRenamed(
        "component", "component_id")
