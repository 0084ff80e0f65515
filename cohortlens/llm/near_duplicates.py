"""Near-duplicate documents by SimHash, searched with vantage-point trees.

A document's fingerprint has 64 bits; bit i is set if it is set in more than half
of the hashes of the document's word shingles.  Documents whose fingerprints
differ in few bits are linked, and linked documents form components.

Random fingerprints lie about 32 bits from any vantage point, so a tree over all
of them would prune little.  Its top level therefore uses a tighter bound: the 64
bits are cut into blocks, and two fingerprints within ``max_bits`` agree at
distance zero on some choice of all but ``max_bits`` blocks.  Each choice deals the
fingerprints into shards of equal block values.  Inside a
shard only fingerprints whose distances from a vantage point differ by at most
``max_bits`` are compared; a shard reports one link per fingerprint instead of all pairs.

A shard that is still large holds dense groups of near copies.  Comparing random samples
of it joins nearly all of a group, and from then on only links between different
components matter: the fingerprints outside the shard's largest component look for
others.  They search a vantage-point tree in which every fingerprint is stored in one
part only, visit the parts that the triangle inequality allows, and leave those that
hold nothing but their own component.  Every link that joins two components is found.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.text import slices, split_words
from cohortlens.operators.graph import component_roots
from cohortlens.session import stored

HASH_SEED = 42


def near_duplicate_components(docs: DataFrame, words: int = 5, max_bits: int = 3, id_col: str = "doc_id",
                              text_col: str = "text", shard_rows: int = 4096) -> DataFrame:
    """``(id, fingerprint, component)`` per row of ``docs``.

    ``words`` is the shingle length.  ``fingerprint`` is a signed long;
    ``component`` is the smallest id reachable over links of at most ``max_bits``
    differing bits.  A text with fewer words has one shingle of all its words; a
    text without words (null or blank) has fingerprint zero and links like any
    other.  Rows with a null id link others like any row; their own component is null only
    if no row in it has an id.
    """
    prints = stored(fingerprints(docs, words, id_col, text_col))
    distinct = stored(prints.groupBy("fingerprint").agg(F.min("id").alias("id")))
    nodes = distinct.select("fingerprint", F.col("fingerprint").alias("first"))
    roots = component_roots(fingerprint_links(nodes, max_bits, shard_rows)).toDF("fingerprint", "root")
    named = stored(distinct.join(roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint")))
    smallest = named.groupBy("root").agg(F.min("id").alias("component"))
    labels = named.join(smallest, "root").select("fingerprint", "component")
    return prints.join(labels, "fingerprint").select(
        F.col("id").alias(id_col), "fingerprint", "component")


def fingerprints(docs: DataFrame, words: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, fingerprint)`` per row, over texts with A to Z in lower case."""
    kind = docs.schema[id_col].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", 2 << 20):
            prints = simhash(batch.column("text"), words)
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(prints.view(np.int64))],
                                             ["id", "fingerprint"])

    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(
        run, f"id {kind}, fingerprint long")


def simhash(texts: pa.Array, length: int) -> np.ndarray:
    """Fingerprints of the texts from the 64-bit hashes of their shingles of ``length`` words."""
    words, starts = split_words(pc.ascii_lower(pc.fill_null(texts, "")))
    sizes = np.diff(starts)
    ones = np.zeros((len(sizes), 64), np.int64)
    if len(words) >= length:
        n = len(words) - length + 1
        joined = pc.binary_join_element_wise(*[words.slice(k, n) for k in range(length)], " ")
        doc = np.repeat(np.arange(len(sizes)), sizes)
        inside = doc[:n] == doc[length - 1:]
        joined, doc = joined.filter(pa.array(inside)), doc[:n][inside]
        step = 1 << 16
        for at in range(0, len(doc), step):
            part = joined.slice(at, step).to_pylist()
            hashes = np.fromiter((xxhash.xxh64_intdigest(s, HASH_SEED) for s in part), np.uint64, len(part))
            bits = np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(-1, 64)
            first = np.flatnonzero(np.diff(doc[at:at + step], prepend=-1))
            ones[doc[at:at + step][first]] += np.add.reduceat(bits, first, axis=0, dtype=np.int64)
    total = np.maximum(sizes - length + 1, 1)
    for i in np.flatnonzero((sizes > 0) & (sizes < length)):
        whole = " ".join(words.slice(starts[i], sizes[i]).to_pylist())
        value = np.array([xxhash.xxh64_intdigest(whole, HASH_SEED)], np.uint64)
        ones[i] = np.unpackbits(value.view(np.uint8), bitorder="little")
    return np.packbits(2 * ones > total[:, None], axis=1, bitorder="little").view(np.uint64).ravel()


def fingerprint_links(prints: DataFrame, max_bits: int, shard_rows: int = 4096) -> DataFrame:
    """Links ``(a, b)`` between the names ``first`` of fingerprints within ``max_bits`` of each other.

    ``prints`` holds different fingerprints, each with a name ``first``.  The links connect
    exactly the fingerprints that a chain of close pairs connects.
    """
    total = prints.count()
    shards = stored(_by_equal_blocks(prints, block_choices(total, max_bits, shard_rows / 8)))
    large = stored(shards.groupBy("shard").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > shard_rows))
    links = _close_in_shards(shards.join(large, "shard", "left_anti"), max_bits, total)
    if large.isEmpty():
        return links
    dense = stored(shards.join(large, "shard"))
    known = stored(component_roots(_close_in_shards(_samples(dense, shard_rows / 4), max_bits, total)))
    members = stored(dense.join(known.withColumnRenamed("node", "first"), "first", "left").select(
        "shard", "fingerprint", F.coalesce("component", "first").alias("root")))
    links = links.union(known.select("node", "component"))
    for found in _links_between(members, max_bits, shard_rows):
        links = links.union(found)
    return links


def block_choices(total: int, max_bits: int, shard_rows: float) -> list[int]:
    """Masks of the bits that must agree, fine enough for shards of about ``shard_rows`` fingerprints.

    With max_bits + s blocks, any close pair agrees on s of them.
    """
    for agreeing in range(1, 65 - max_bits):
        cuts = np.linspace(0, 64, max_bits + agreeing + 1).astype(int)
        blocks = [sum(1 << int(bit) for bit in range(lo, hi)) for lo, hi in zip(cuts, cuts[1:])]
        masks = [sum(choice) for choice in combinations(blocks, agreeing)]
        if total / 2 ** min(mask.bit_count() for mask in masks) <= shard_rows:
            break
    return masks


def _by_equal_blocks(prints: DataFrame, masks: list[int]) -> DataFrame:
    """One row per fingerprint and mask; fingerprints equal under a mask share its shard."""
    signed = [mask - (1 << 64) if mask >> 63 else mask for mask in masks]
    keys = F.array(*[F.xxhash64(F.lit(i), F.col("fingerprint").bitwiseAND(F.lit(mask)))
                     for i, mask in enumerate(signed)])
    return prints.select(F.explode(keys).alias("shard"), "fingerprint", "first")


def _samples(dense: DataFrame, size: float) -> DataFrame:
    """Each large shard dealt at random, twice, to shards of about ``size`` fingerprints."""
    keys = [F.xxhash64("shard", F.lit(i), F.pmod(F.xxhash64(F.lit(i), "fingerprint"), F.ceil(F.col("n") / size)))
            for i in range(2)]
    return dense.select(F.explode(F.array(*keys)).alias("shard"), "fingerprint", "first")


def _links_between(members: DataFrame, max_bits: int, shard_rows: int) -> Iterator[DataFrame]:
    """Links between the roots of different components that are close within a shard.

    ``members`` holds ``(shard, fingerprint, root)``.  Of two components in a shard at least one is
    not its largest, so only the fingerprints of those search.
    """
    sizes = members.groupBy("shard", "root").agg(F.count(F.lit(1)).alias("n"))
    main = stored(sizes.groupBy("shard").agg(F.max_by("root", F.struct("n", "root")).alias("main")))
    asking = stored(members.join(main, "shard").where("root <> main").select("shard", "fingerprint", "root"))
    level = 0
    while not asking.isEmpty():
        level += 1
        asked = stored(asking.groupBy("shard").agg(F.count(F.lit(1)).alias("asked")))
        parts = stored(members.join(asked, "shard").groupBy("shard", "asked").agg(
            F.count(F.lit(1)).alias("n"), F.min("root").alias("low"), F.max("root").alias("high"),
            F.min_by("fingerprint", F.xxhash64(F.lit(level), "fingerprint")).alias("vantage")))
        asking = asking.join(parts, "shard").where("low <> high or low <> root")
        small, large = F.col("n") <= shard_rows, F.col("n") > shard_rows
        yield _close_components(asking.where(small), members.join(parts.where(small), "shard"), max_bits, shard_rows)

        far = F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("vantage")))
        seen = members.join(parts.where(large), "shard").withColumn("far", far)
        edges = stored(seen.groupBy("shard", "vantage").agg(
            F.least(F.percentile_approx("far", 0.5), F.max("far") - 1).alias("edge")))
        members = stored(members.join(edges, "shard").select(
            F.xxhash64("shard", far > F.col("edge")).alias("shard"), "fingerprint", "root"))
        sides = F.array(F.when(far <= F.col("edge") + max_bits, False), F.when(far > F.col("edge") - max_bits, True))
        asking = stored(asking.where(large).drop("vantage").join(edges, "shard").select(
            "shard", "fingerprint", "root", F.explode(sides).alias("outside")).where("outside is not null").select(
            F.xxhash64("shard", "outside").alias("shard"), "fingerprint", "root"))


def _close_components(asking: DataFrame, members: DataFrame, max_bits: int, most: int) -> DataFrame:
    """Links between the roots of searching fingerprints and of close members of the same shard.

    Both sides carry ``asked``, the number that search the shard; each ``most`` of them get the members anew.
    """
    kind = members.schema["root"].dataType.simpleString()
    turns = F.ceil(F.col("asked") / most).cast("int")
    asking = asking.withColumn("turn", F.pmod(F.xxhash64("fingerprint"), turns).cast("int"))
    members = members.withColumn("turn", F.explode(F.sequence(F.lit(0), turns - 1)))

    def run(left: pa.Table, right: pa.Table) -> pa.Table:
        roots = pa.chunked_array(left.column("root").chunks + right.column("root").chunks,
                                 left.schema.field("root").type).combine_chunks().dictionary_encode()
        codes = roots.indices.to_numpy(zero_copy_only=False).astype(np.int64)
        mine, theirs = codes[:len(left)], codes[len(left):]
        a, b = left.column("fingerprint").to_numpy(), right.column("fingerprint").to_numpy()
        pairs = np.zeros(0, np.int64)
        for at in range(0, len(a), 256):
            part = slice(at, at + 256)
            near = np.bitwise_count((a[part, None] ^ b).view(np.uint64)) <= max_bits
            row, column = np.nonzero(near & (mine[part, None] != theirs))
            pairs = np.union1d(pairs, mine[part][row] * len(codes) + theirs[column])
        return pa.table({"a": roots.dictionary.take(pa.array(pairs // max(1, len(codes)))),
                         "b": roots.dictionary.take(pa.array(pairs % max(1, len(codes))))})

    columns = ["shard", "turn", "fingerprint", "root"]
    return asking.select(columns).groupBy("shard", "turn").cogroup(
        members.select(columns).groupBy("shard", "turn")).applyInArrow(run, f"a {kind}, b {kind}")


def _close_in_shards(shards: DataFrame, max_bits: int, total: int) -> DataFrame:
    """Links that connect the close fingerprints of each shard."""
    kind = shards.schema["first"].dataType.simpleString()
    session = shards.sparkSession
    tasks = max(int(session.conf.get("spark.sql.shuffle.partitions")), total // 20_000)

    def run(table: pa.Table) -> pa.Table:
        first = table.column("first")
        a, b = close_links(table.column("shard").to_numpy(), table.column("fingerprint").to_numpy(), max_bits)
        return pa.table({"a": first.take(pa.array(a)), "b": first.take(pa.array(b))})

    return shards.withColumn("task", F.pmod(F.col("shard"), F.lit(tasks))).groupBy("task").applyInArrow(
        run, f"a {kind}, b {kind}")


def close_links(shard: np.ndarray, prints: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers of links that connect each shard's close fingerprints, one per row at most.

    Rows are sorted by shard and distance from the shard's vantage point, and every row is
    compared with the k-th after it for k = 1, 2, ... as long as the triangle inequality
    lets the two be close.
    """
    prints = prints.view(np.uint64)
    order = np.lexsort((prints, shard))
    shard, prints = shard[order], prints[order]
    start = np.maximum.accumulate(np.where(np.diff(shard, prepend=shard[:1] - 1) != 0, np.arange(len(shard)), 0))
    far = np.bitwise_count(prints ^ prints[start]).astype(np.int64)
    again = np.lexsort((far, start))
    order, start, prints, far = order[again], start[again], prints[again], far[again]
    root = np.arange(len(order))
    row, k = np.arange(len(order)), 0
    while len(row):
        k += 1
        row = row[row + k < len(order)]
        row = row[(start[row + k] == start[row]) & (far[row + k] - far[row] <= max_bits)]
        close = row[np.bitwise_count(prints[row] ^ prints[row + k]) <= max_bits]
        root = _join(root, close, close + k)
    linked = np.flatnonzero(root != np.arange(len(root)))
    return order[linked], order[root[linked]]


def _join(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Merge the sets of a[i] and b[i]; every entry of ``root`` then names its set's first row."""
    while len(a):
        low, high = np.minimum(root[a], root[b]), np.maximum(root[a], root[b])
        apart = low != high
        a, b = a[apart], b[apart]
        if not len(a):
            break
        np.minimum.at(root, high[apart], low[apart])
        while (root[root] != root).any():
            root = root[root]
    return root
