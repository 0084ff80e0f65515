"""Texts that share most of their word n-grams: an exact Jaccard join over partitions of the n-gram universe.

Two sets with similarity t differ in at most (1 - t) / (1 + t) of their joint size.  Texts are banded by size,
so that in each band the number d of differences is bounded.  A hash deals every n-gram into one of the band's segments.
With more than d segments, two similar sets agree on whole segments, so each set is indexed by
its subset in every segment.  What a key costs is the unrelated sets that hold it too, and those are many
only for subsets of no or one n-gram.  A band therefore has some segments to spare, and a set leaves its empty
subsets out unless they are more than are spare, and likewise those of at most one n-gram.  Where d is small, half as many segments do:
there the sets are indexed by each subset and its neighbourhood of one deletion, which meet if the subsets
differ by one n-gram.

Sets with a key in common form candidate groups.  The sets of a small group are compared with one another.  In a
large one that would not scale, since near copies of one text may number millions.  There every set is reduced to what
separates it from the group's core, the n-grams that most of a sample hold.  Sets close to the core are linked through the
closest one, which proves them similar.  Any other link needs separating n-grams in common; it is found through the first of them
in a fixed order (prefix filter) and checked exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.llm.text import hash_words, one_array, owners, run_hashes, slices, split_words
from cohortlens.operators.graph import component_roots
from cohortlens.session import stored

BAND = 1.25                      # each band's largest size over that of the one below
FEW = 3                          # up to this many differences, sets are indexed with one-deletion neighbourhoods
ODD = np.uint64(0x9E3779B97F4A7C15)


def similar_components(docs: DataFrame, words: int = 5, percent: int = 80, id_col: str = "doc_id",
                       text_col: str = "text", few: int = 48,
                       pair_rows: int = 4096) -> DataFrame:
    """``(id, n_shingles, component)`` per row of ``docs``.

    A text's set holds its different runs of ``words`` words, A to Z in lower case; with fewer words, all
    of them as one.  Two texts are linked if ``percent`` per cent of their joint set are common;
    ``component`` is the smallest id reachable over links.  Null and blank texts have no
    set and are linked with nothing: their component is their own id.  Rows with a null id link others like any
    row; their own component is null if it holds no id.

    Sets are compared by 64-bit hashes of their n-grams.  Groups of up to ``few`` sets are compared directly.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    rows = stored(_indexed(texts, words, percent))
    groups = component_roots(_shared_keys(rows))
    links = _links(stored(_members(texts, rows, groups, few)), words, percent, few, pair_rows)
    roots = component_roots(links)
    named = rows.groupBy("set").agg(F.min("id").alias("first")).join(
        roots.withColumnRenamed("node", "set"), "set", "left").withColumn("root", F.coalesce("component", "set"))
    first = stored(named.groupBy("root").agg(F.min("first").alias("smallest")))
    labels = stored(named.join(first, "root").select("set", "smallest"))
    own = rows.select("id", "n", "set").join(labels, "set", "left")
    component = F.when(F.col("n") == 0, F.col("id")).otherwise(F.col("smallest"))
    return own.select(F.col("id").alias(id_col), F.col("n").alias("n_shingles"), component.alias("component"))


def shingle_sets(texts: pa.Array, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's different runs of ``length`` words, ascending, and where each text's start."""
    words, starts = split_words(pc.ascii_lower(pc.fill_null(texts, "")))
    sizes, hashes = np.diff(starts), hash_words(words)
    runs = np.where(sizes > 0, np.maximum(sizes - length + 1, 1), 0)
    ends = np.cumsum(runs)
    found = np.zeros(runs.sum(), np.uint64)
    text = np.repeat(np.arange(len(runs)), runs)
    at = np.arange(len(found)) + (starts[:-1] - ends + runs)[text]
    full = sizes[text] >= length
    found[full] = run_hashes(hashes, at[full], length)
    for size in range(1, length):                                         # short texts: all words as one run
        short = sizes[text] == size
        found[short] = run_hashes(hashes, at[short], size) + np.uint64(size)
    for start, end in zip(ends - runs, ends):
        found[start:end].sort()
    new = np.append(True, (found[1:] != found[:-1]) | (text[1:] != text[:-1]))[:len(found)]
    return found[new], np.searchsorted(text[new], np.arange(len(sizes) + 1))


def mixed(values: np.ndarray) -> np.ndarray:
    """Hashes scrambled so that their sums can stand for sets."""
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return (values ^ (values >> np.uint64(29))) * ODD


def set_names(hashes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """One 64-bit name per set, the same for equal sets."""
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mixed(hashes), dtype=np.uint64)])
    return mixed(total[starts[1:]] - total[starts[:-1]] + np.diff(starts).astype(np.uint64)).view(np.int64)


def bands(largest: int, percent: int) -> list[tuple[int, int, int]]:
    """``(lowest, highest, differences)`` of each band: sizes of the larger set of a pair, and how far the two may differ."""
    found, low = [], 1
    while low <= largest:
        high = max(low, int(low * BAND))
        found.append((low, high, (100 - percent) * 2 * high // (100 + percent)))
        low = high + 1
    return found


def set_keys(hashes: np.ndarray, starts: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Index keys of the sets and the number of each key's set; any two similar, unequal sets share a key."""
    sizes = np.diff(starts)
    scrambled = mixed(hashes)
    keys, of_set = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for band, (low, high, most) in enumerate(bands(int(sizes.max(initial=0)) * 100 // percent, percent)):
        inside = np.flatnonzero((sizes * 100 >= low * percent) & (sizes <= high))
        if not most or not len(inside):
            continue
        spare = 0 if most <= FEW else 2 + most // 8
        segments = most // 2 + 1 if most <= FEW else most + 1 + spare
        size = sizes[inside]
        owner = np.repeat(np.arange(len(inside)), size)
        place = np.arange(size.sum()) + np.repeat(starts[inside] - np.cumsum(size) + size, size)
        cell = owner * segments + ((hashes[place] >> np.uint64(20)) % np.uint64(segments)).astype(np.int64)
        total = np.zeros(len(inside) * segments, np.uint64)
        np.add.at(total, cell, scrambled[place])
        salt = mixed((np.arange(segments) + band * 1_000_003).astype(np.uint64) + ODD)
        if most <= FEW:
            keys += [total + np.tile(salt, len(inside)), total[cell] - scrambled[place] + salt[cell % segments]]
            of_set += [np.repeat(inside, segments), inside[owner]]
        else:
            held = np.bincount(cell, minlength=len(total))
            needed = [np.repeat((held <= few).reshape(-1, segments).sum(axis=1) > spare, segments) for few in (0, 1)]
            used = np.flatnonzero(np.where(held > 1, True, np.where(held == 1, needed[1], needed[0])))
            keys.append(total[used] + salt[used % segments])
            of_set.append(inside[used // segments])
    return mixed(np.concatenate(keys)), np.concatenate(of_set)


def _indexed(texts: DataFrame, words: int, percent: int) -> DataFrame:
    """``(id, n, set, text_hash, near, keys)`` per row.

    ``set`` names the text's set, null if it is empty.  Of the sets in one slice of the table that share a key, only the
    first sends it in ``keys``; the others name that set in ``near``.  A very common key thus counts once per slice.
    """
    kind = texts.schema["id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", 8 << 20):
            hashes, starts = shingle_sets(batch.column("text"), words)
            names, sizes = set_names(hashes, starts), np.diff(starts)
            keys, of_set = set_keys(hashes, starts, percent)
            _, first = np.unique(names, return_index=True)
            once = np.zeros(len(names), bool)
            once[first] = True
            keys, of_set = keys[once[of_set]], of_set[once[of_set]]
            order = np.lexsort((of_set, keys))
            keys, of_set = keys[order], of_set[order]
            new = np.append(True, keys[1:] != keys[:-1])[:len(keys)]
            leader = of_set[np.maximum.accumulate(np.where(new, np.arange(len(keys)), 0))]
            pairs = np.unique(np.stack([of_set, leader], 1)[of_set != leader], axis=0)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(sizes), pa.array(names, mask=sizes == 0), batch.column("text_hash"),
                 _lists(pairs[:, 0], names[pairs[:, 1]], len(names)),
                 _lists(of_set[new], keys[new].view(np.int64), len(names))],
                ["id", "n", "set", "text_hash", "near", "keys"])

    return texts.withColumn("text_hash", F.xxhash64("text")).mapInArrow(
        run, f"id {kind}, n long, set long, text_hash long, near array<long>, keys array<long>")


def _lists(row: np.ndarray, values: np.ndarray, rows: int) -> pa.Array:
    """One list per row number from values with their row numbers."""
    order = np.argsort(row, kind="stable")
    cuts = np.searchsorted(row[order], np.arange(rows + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(cuts), pa.array(values[order]))


def _shared_keys(rows: DataFrame) -> DataFrame:
    """Links ``(a, b)`` from each set to the first one with the same key."""
    keys = rows.select(F.col("set").alias("a"), F.explode("keys").alias("key"))
    first = keys.withColumn("b", F.min("a").over(Window.partitionBy("key"))).where("a <> b").select("a", "b")
    return first.union(rows.select("set", F.explode("near"))).distinct()


def _members(texts: DataFrame, rows: DataFrame, groups: DataFrame, few: int) -> DataFrame:
    """``(text, group, members, drawn)``: one text of every set that shares a key with another.

    Up to ``few`` sets of each group are ``drawn``.  Texts are shuffled once whatever the number wanted.
    """
    named = stored(groups.select(F.col("node").alias("set"), F.col("component").alias("group")))
    sizes = named.groupBy("group").agg(F.count(F.lit(1)).alias("members"))
    drawn = named.groupBy("group", F.pmod(F.xxhash64("set"), F.lit(few))).agg(F.min("set").alias("set")).select(
        "set", F.lit(True).alias("drawn"))
    wanted = stored(rows.groupBy("set").agg(F.min("text_hash").alias("text_hash")).join(named, "set").join(
        drawn, "set", "left").join(sizes, "group").select("text_hash", "group", "members", "drawn"))
    return texts.select("text", F.xxhash64("text").alias("text_hash")).join(
        wanted.hint("merge"), "text_hash").dropDuplicates(["text_hash"]).drop("text_hash")


def _links(members: DataFrame, words: int, percent: int, few: int, pair_rows: int) -> DataFrame:
    """Links ``(a, b)`` that connect exactly the sets that a chain of similar pairs connects."""

    def compare(table: pa.Table) -> pa.Table:
        hashes, starts = shingle_sets(one_array(table.column("text")), words)
        names = set_names(hashes, starts)
        sets = pa.ListArray.from_arrays(pa.array(starts.astype(np.int32)), pa.array(hashes.view(np.int64)))
        a, b = similar_links(sets, np.diff(starts), np.ones(len(names), bool), percent)
        return pa.table({"a": names[a], "b": names[b]})

    small = members.where(F.col("members") <= few).groupBy("group").applyInArrow(compare, "a long, b long")
    large = members.where(F.col("members") > few)
    return small.union(_links_around_cores(stored(_sets(large, words)), percent, pair_rows))


def _sets(members: DataFrame, words: int) -> DataFrame:
    """``(group, drawn, set, n, hashes)`` of members, hashes as sorted bytes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", 8 << 20):
            hashes, starts = shingle_sets(batch.column("text"), words)
            packed = [hashes[a:b].tobytes() for a, b in zip(starts, starts[1:])]
            yield pa.RecordBatch.from_arrays(
                [batch.column("group"), batch.column("drawn"), pa.array(set_names(hashes, starts)), pa.array(np.diff(starts)),
                 pa.array(packed, pa.binary())], ["group", "drawn", "set", "n", "hashes"])

    return members.select("group", "drawn", "text").mapInArrow(
        run, "group long, drawn boolean, set long, n long, hashes binary")


def _links_around_cores(members: DataFrame, percent: int, pair_rows: int) -> DataFrame:
    """Links within large groups: through the set closest to the core, or by differences in common."""
    cores = stored(members.where("drawn").select("group", "hashes").groupBy("group").applyInArrow(
        _core, "group long, core binary"))

    def separate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            apart = [_apart(np.frombuffer(h, np.uint64), np.frombuffer(c, np.uint64))
                     for h, c in zip(batch.column("hashes").to_pylist(), batch.column("core").to_pylist())]
            sizes = np.array([len(a) for a in apart])
            cuts = pa.array(np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32))
            yield pa.RecordBatch.from_arrays(
                [*[batch.column(c) for c in ("group", "set", "n")],
                 pa.ListArray.from_arrays(cuts, pa.array(np.concatenate([np.zeros(0, np.uint64), *apart]).view(np.int64)))],
                ["group", "set", "n", "apart"])

    separated = stored(members.join(cores, "group").mapInArrow(separate, "group long, set long, n long, apart array<long>"))
    # Two sets whose distances from the core add up to no more than they may differ are similar: excess(a) + excess(b) <= 0.
    excess = (100 + percent) * F.size("apart") - (100 - percent) * F.col("n")
    known = separated.withColumn("excess", excess)
    closest = known.groupBy("group").agg(F.min(F.struct("excess", "set")).alias("best")).select("group", "best.*")
    closest = stored(closest.toDF("group", "least", "b"))
    judged = known.join(closest, "group").withColumn("open", F.col("excess") + F.col("least") > 0)
    near = judged.where("not open and set <> b").select(F.col("set").alias("a"), "b")
    unsettled = stored(judged.where("open").select("group").distinct())
    return near.union(_links_by_differences(stored(judged.join(unsettled, "group", "left_semi").select(
        "group", "set", "n", "apart", "open")), percent, pair_rows))


def _core(key: tuple, table: pa.Table) -> pa.Table:
    """The n-grams that more than half of a group's sample hold."""
    sets = [np.frombuffer(h, np.uint64) for h in table.column("hashes").to_pylist()]
    values, times = np.unique(np.concatenate(sets), return_counts=True)
    return pa.table({"group": pa.array([key[0].as_py()], pa.int64()),
                     "core": pa.array([values[2 * times > len(sets)].tobytes()], pa.binary())})


def _apart(hashes: np.ndarray, core: np.ndarray) -> np.ndarray:
    """What a set has and the core has not, then the reverse; both ascending."""
    return np.concatenate([np.setdiff1d(hashes, core, assume_unique=True), np.setdiff1d(core, hashes, assume_unique=True)])


def _links_by_differences(sets: DataFrame, percent: int, pair_rows: int) -> DataFrame:
    """Links of open sets with sets that differ from the core in the same n-grams.

    A similar set lacks or adds all but n (1 - t) / t of a set's separating n-grams too.  Taken in the same order,
    the first of that many and one more therefore hold one in common.  The order begins with n-grams that the core has
    not, since those are rare.  Where one n-gram separates very many sets, they are compared in blocks of ``pair_rows`` rows.
    """
    looked_up = F.floor(F.col("n") * (100 - percent) / percent).cast("int") + 1
    first = sets.select("set", "group", F.explode(F.slice("apart", 1, looked_up)).alias("value")).select(
        "set", F.xxhash64("group", "value").alias("value"))
    times = first.groupBy("value").agg(F.count(F.lit(1)).alias("times")).where("times > 1")
    prefix = first.join(times, "value")
    blocks = F.ceil(F.col("times") / pair_rows).cast("int")
    own = F.pmod(F.xxhash64("set"), blocks).cast("int")
    dealt = prefix.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1))).select(
        "set", F.xxhash64("value", F.least("own", "other"), F.greatest("own", "other")).alias("block"))
    ready = dealt.join(sets.select("set", "n", "apart", "open"), "set")

    def compare(table: pa.Table) -> pa.Table:
        a, b = similar_links(one_array(table.column("apart")), table.column("n").to_numpy(),
                             table.column("open").to_numpy(), percent)
        names = table.column("set").to_numpy()
        return pa.table({"a": names[a], "b": names[b]})

    return ready.groupBy("block").applyInArrow(compare, "a long, b long").distinct()


def similar_links(apart: pa.ListArray, n: np.ndarray, is_open: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers of links that connect what similar pairs connect, given that the rows not open are connected.

    Rows are given by the n-grams that separate them from the core, none without any, and their set's size ``n``.
    """
    sizes = pc.list_value_length(apart).to_numpy(zero_copy_only=False)
    values, codes = np.unique(apart.flatten().to_numpy(), return_inverse=True)
    starts = np.cumsum(sizes) - sizes
    root = np.where(is_open, np.arange(len(n)), np.argmin(is_open))
    mine = np.zeros(len(values), bool)
    links = []
    for row in np.flatnonzero(is_open):
        if (root == root[row]).all():
            continue
        own = codes[starts[row]:starts[row] + sizes[row]]
        mine[own] = True
        common = np.add.reduceat(mine[codes], starts, dtype=np.int64)
        mine[own] = False
        differing = sizes + sizes[row] - 2 * common
        similar = (100 - percent) * (n + n[row]) >= (100 + percent) * differing
        found, at = np.unique(root[similar & (root != root[row])], return_index=True)
        if len(found):
            links.append(np.stack([np.full(len(found), row), np.flatnonzero(similar & (root != root[row]))[at]]))
            root[np.isin(root, found)] = root[row]
    return tuple(np.concatenate(links, axis=1)) if links else (np.zeros(0, np.int64), np.zeros(0, np.int64))
