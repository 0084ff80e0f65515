"""Mixing of sources to target weights by dependent rounding, in DataFrame operations alone.

Every source is to supply a target number of words, so each of its documents is wanted
target / size times.  The whole part of that rate is taken as copies; what is left over
is a fraction that has to become zero or one.  Documents are paired, and words are moved
from one to the other, in a random direction that keeps each expectation, until one of
the two is settled.  The sum of expected words of a source never changes, so the result
misses the target by at most half of its last open document.  Pairs are settled within
small blocks; what stays open in each block goes to the next, smaller level.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.session import stored

BLOCK = 32


def source_targets(sources: DataFrame, most: float = 3.0) -> DataFrame:
    """Add ``target`` to rows of ``(source, size, weight)``.

    Targets share out the sum of all sizes by weight.  None exceeds ``most`` times its
    source's size; what that cuts off is shared among the others by weight, until none is
    above.  Only sums travel to the driver.  Null and negative weights count as zero.
    """
    weight, limit = F.greatest(F.coalesce("weight", F.lit(0)), F.lit(0)).cast("double"), F.col("size") * F.lit(most)
    total = sources.agg(F.sum("size")).first()[0] or 0
    level, closed = 0.0, -1
    while True:
        full = limit <= weight * F.lit(level)
        n, held, shares = sources.agg(F.count_if(full), F.sum(F.when(full, limit)),
                                      F.sum(F.when(~full, weight))).first()
        if n == closed or not shares:
            break
        closed, level = n, (total - (held or 0.0)) / shares
    return sources.withColumn("target", F.least(limit, weight * F.lit(level)).cast("double"))


def mix(sized: DataFrame, targets: DataFrame, seed: int = 0) -> DataFrame:
    """How often to take each document so that every source meets its target.

    ``sized`` holds ``(id, source, size)`` and ``targets`` ``(source, size, target)``, one row
    per source, null being a source.  The result has a row per row of ``sized`` with
    ``source_size``, ``target`` and ``copies``, the same for every run over the same rows.
    Rows that agree in all three columns are taken equally often.  Rows of size zero have
    nothing to add and get no copies.
    """
    rows = sized.groupBy("source", "id", "size").agg(F.count(F.lit(1)).alias("n"))
    wanted = targets.select(F.col("source").alias("_source"), F.col("size").alias("source_size"), "target")
    rows = rows.join(wanted, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
    rate = F.when(F.col("size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    rows = stored(rows.withColumn("whole", F.floor(rate)).withColumn("part", rate - F.floor(rate)))

    open_rows = rows.where("part > 0")
    blocks = open_rows.groupBy("source").agg(F.ceil(F.count(F.lit(1)) / BLOCK).alias("blocks"))
    most = blocks.agg(F.max("blocks")).first()[0]
    item = F.struct("id", "size", "n", "whole", "source_size", "target", "part")
    open_rows = open_rows.select("source", item.alias("item")).join(
        blocks.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
    settled = [rows.where("part = 0").select("source", item.alias("item"))]
    level = 0
    while most:
        level += 1
        block = F.pmod(F.xxhash64(F.lit(seed), F.lit(level), "item.id", "item.size"), F.col("blocks"))
        folded = stored(open_rows.groupBy("source", "blocks", block.alias("block")).agg(
            F.array_sort(F.collect_list("item")).alias("items")).select("source", "blocks", _settle("items", seed)))
        settled.append(folded.select("source", F.explode("settled.done").alias("item")))
        open_rows = folded.select("source", F.col("settled.open").alias("item"),
                                  F.ceil(F.col("blocks") / BLOCK).alias("blocks"))
        if most == 1:
            settled.append(open_rows.select(
                "source", F.col("item").withField("part", F.round("item.part")).alias("item")))
            break
        most = -(-most // BLOCK)
    out = settled[0]
    for part in settled[1:]:
        out = out.union(part)
    return out.select("source", "item.*").withColumn("row", F.explode(F.expr("array_repeat(0, int(n))"))).select(
        "id", "source", "size", "source_size", "target", (F.col("whole") + F.col("part")).cast("int").alias("copies"))


def mix_documents(docs: DataFrame, sized: DataFrame, targets: DataFrame, id_col: str = "doc_id",
                  source_col: str = "source", seed: int = 0) -> DataFrame:
    """``docs`` with every row repeated, or left out, as ``mix`` says.

    ``sized`` holds ``(id, source, size)`` of the rows.  Rows that share id and source are repeated alike,
    as often as the first of them in the order of size, so ``id_col`` should tell rows apart: where ids
    repeat or are null, a hash of the row does.  Texts are shuffled once and never sorted.
    """
    copies = mix(sized, targets, seed).groupBy("id", "source").agg(F.min_by("copies", "size").alias("_copies"))
    copies = stored(copies.where("_copies > 0").select(F.col("id").alias("_id"), F.col("source").alias("_source"), "_copies"))
    same = docs[id_col].eqNullSafe(F.col("_id")) & docs[source_col].eqNullSafe(F.col("_source"))
    return docs.join(copies.hint("shuffle_hash"), same).withColumn("_copy", F.explode(F.sequence(F.lit(1), "_copies"))).select(docs.columns)


def _settle(items: str, seed: int) -> Column:
    """Fold a block into its settled documents (``part`` zero or one) and the one still open."""

    def pair(state: Column, b: Column) -> Column:
        a = state["open"]
        words_a, words_b = a["size"] * a["n"], b["size"] * b["n"]
        up = F.least((1 - a["part"]) * words_a, b["part"] * words_b)            # words that a can gain from b
        down = F.least(a["part"] * words_a, (1 - b["part"]) * words_b)          # and lose to it
        toss = F.pmod(F.xxhash64(F.lit(seed), a["id"], a["size"], b["id"], b["size"]), F.lit(1 << 52)) / float(1 << 52)
        rise = toss * (up + down) < down
        new_a = F.when(rise, F.when(up == (1 - a["part"]) * words_a, 1.0).otherwise(a["part"] + up / words_a)) \
            .otherwise(F.when(down == a["part"] * words_a, 0.0).otherwise(a["part"] - down / words_a))
        new_b = F.when(rise, F.when(up == b["part"] * words_b, 0.0).otherwise(b["part"] - up / words_b)) \
            .otherwise(F.when(down == (1 - b["part"]) * words_b, 1.0).otherwise(b["part"] + down / words_b))
        a, b = a.withField("part", new_a), b.withField("part", new_b)
        done = a["part"].isin(0.0, 1.0)
        return F.struct(F.when(done, b).otherwise(a).alias("open"),
                        F.concat(state["done"], F.array(F.when(done, a).otherwise(b))).alias("done"))

    first = F.struct(F.element_at(items, 1).alias("open"), F.slice(items, 1, 0).alias("done"))
    return F.aggregate(F.slice(items, 2, F.greatest(F.size(items) - 1, F.lit(0))), first, pair).alias("settled")


def ranked(names: DataFrame, column: str) -> DataFrame:
    """Add ``rank`` from 0 over different values in the order of their code points, null last."""
    session = names.sparkSession
    partitions = int(session.conf.get("spark.sql.shuffle.partitions"))
    order = [F.col(column).isNull(), F.col(column)]
    dealt = stored(names.repartitionByRange(partitions, *order).withColumn("part", F.spark_partition_id()))
    sizes = dealt.groupBy("part").count()                                      # one row per partition
    before = sizes.select("part", (F.sum("count").over(Window.orderBy("part")) - F.col("count")).alias("before"))
    place = F.row_number().over(Window.partitionBy("part").orderBy(*order))
    return dealt.withColumn("place", place).join(before, "part").withColumn(
        "rank", F.col("before") + F.col("place") - 1).drop("part", "place", "before")
