"""Fingerprints, links and components against brute force."""

import glob
import random

import numpy as np
import pyarrow.parquet as pq
import pytest
import xxhash

from cohortlens.llm.near_duplicates import fingerprint_links, near_duplicate_components, simhash
from cohortlens.operators.graph import component_roots
from cohortlens.session import shared_dir


def plain_simhash(text, length):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    for blank in "\t\n\v\f\r":
        words = words.replace(blank, " ")
    words = [w for w in words.split(" ") if w]
    shingles = [" ".join(words[i:i + length]) for i in range(max(1, len(words) - length + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def plain_components(prints, max_bits):
    root = {f: f for f in prints}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for i, a in enumerate(prints):
        for b in prints[:i]:
            if (a ^ b).bit_count() <= max_bits:
                root[max(find(a), find(b))] = min(find(a), find(b))
    return {f: find(f) for f in prints}


TEXTS = ["", None, " \t\n", "one", "One TWO three", "a b c d", "a b c d e f g", "É ü x\vb c D e", "x " * 300,
         "a b c d e f g ", "word " * 3 + "tail \x1f end more"]


def test_fingerprints_match_the_definition():
    import pyarrow as pa
    assert simhash(pa.array(TEXTS), 4).tolist() == [plain_simhash(t, 4) for t in TEXTS]


def test_components_over_documents(spark):
    rng = random.Random(5)
    texts = TEXTS + [" ".join(rng.choice("abcdefgh") * 3 for _ in range(40)) for _ in range(40)]
    long = [f"w{i}" for i in range(2000)]
    texts += [" ".join(long)] * 3 + [" ".join(long[:-1] + ["other"])]
    rows = [(i + 5, t, "clash") for i, t in enumerate(texts)] + [(None, texts[-1], "clash")]
    got = near_duplicate_components(
        spark.createDataFrame(rows, "doc_id long, text string, first string"), 4, 4).collect()
    prints = {r[0]: plain_simhash(r[1], 4) for r in rows}
    roots = plain_components(sorted(set(prints.values())), 4)
    smallest = {}
    for doc, value in prints.items():
        if doc is not None:
            smallest[roots[value]] = min(doc, smallest.get(roots[value], doc))
    assert len(got) == len(rows)
    for r in got:
        assert r["fingerprint"] % 2**64 == prints[r["doc_id"]]
        assert r["component"] == smallest[roots[prints[r["doc_id"]]]]


def test_a_document_without_id_links_others(spark):
    rng = random.Random(3)
    chain = [[f"w{rng.randrange(500)}" for _ in range(120)]]
    prints = [plain_simhash(" ".join(chain[0]), 4)]
    while (prints[0] ^ prints[-1]).bit_count() <= 4:                  # copies of copies, until the ends are apart
        words = list(chain[-1])
        words[rng.randrange(120)] = f"v{rng.randrange(500)}"
        value = plain_simhash(" ".join(words), 4)
        if (prints[-1] ^ value).bit_count() <= 4:
            chain, prints = chain + [words], prints + [value]
    middle = [(None, " ".join(words)) for words in chain[1:-1]]
    docs = spark.createDataFrame([(9, " ".join(chain[0])), (7, " ".join(chain[-1])), *middle], "doc_id long, text string")
    got = near_duplicate_components(docs, 4, 4).collect()
    assert middle and {r["component"] for r in got} == {7}


@pytest.mark.parametrize("shard_rows", [4096, 150])
def test_links_connect_what_close_pairs_connect(spark, shard_rows):
    rng = random.Random(shard_rows)
    centre = rng.getrandbits(64)
    prints = {rng.getrandbits(64) for _ in range(300)}
    for _ in range(400):                                # a dense group, some of it linked only through others
        value = centre
        for _ in range(rng.randint(0, 12)):
            value ^= 1 << rng.randrange(64)
        prints.add(value)
    prints = sorted(prints)
    rows = [(int(np.uint64(p).astype(np.int64)), i) for i, p in enumerate(prints)]
    links = fingerprint_links(spark.createDataFrame(rows, "fingerprint long, first long"), 4, shard_rows)
    got = {r["node"]: r["component"] for r in component_roots(links).collect()}
    want = plain_components(prints, 4)
    assert {i: prints[got.get(i, i)] for i in range(len(prints))} == {i: want[p] for i, p in enumerate(prints)}


def test_rows_stay_few_in_a_dense_group(spark):
    rng = random.Random(1)
    loose = rng.sample(range(64), 20)                       # the bits that one changed word can turn
    prints = {sum(1 << bit for bit in loose if rng.random() < 0.3) for _ in range(12_000)}
    rows = [(int(np.uint64(p).astype(np.int64)), i) for i, p in enumerate(sorted(prints))]
    table = spark.createDataFrame(rows, "fingerprint long, first long")
    files = f"{shared_dir(spark)}/cohortlens/steps/*/*.parquet"
    before = set(glob.glob(files))
    links = fingerprint_links(table, 4, 500)
    written = sum(pq.read_metadata(f).num_rows for f in set(glob.glob(files)) - before)
    assert written < 60 * len(rows)
    assert {r["component"] for r in component_roots(links).collect()} == {0}


def test_empty_table(spark):
    assert near_duplicate_components(spark.createDataFrame([], "doc_id long, text string")).collect() == []
