"""Targets against hand-worked shares; copies against what dependent rounding promises."""

from collections import defaultdict

from cohortlens.llm.mixing import mix, mix_documents, ranked, source_targets


def test_targets_share_the_excess(spark):
    rows = [("a", 10, 5.0), ("b", 100, 1.0), (None, 890, 4.0), ("empty", 0, 2.0), ("unwanted", 0, None)]
    got = {r["source"]: r["target"] for r in source_targets(
        spark.createDataFrame(rows, "source string, size long, weight double")).collect()}
    assert got == {"a": 30.0, "b": 194.0, None: 776.0, "empty": 0.0, "unwanted": 0.0}


def test_copies_meet_the_targets(spark):
    rows = [(i, "big", 1 + i * 37 % 90) for i in range(3000)] + [(i, "small", 5 + i % 7) for i in range(5000, 5040)]
    rows += [(9000 + i, None, 10) for i in range(50)] + [(9999, "big", 0), (None, "big", 20), (None, "big", 20)]
    rows += [(77777, "one", 1000)]
    sized = spark.createDataFrame(rows, "id long, source string, size long")
    sizes = defaultdict(int)
    for _, source, size in rows:
        sizes[source] += size
    weights = [(s, n, w) for (s, n), w in zip(sorted(sizes.items(), key=str), [2.0, 1.0, 3.0, 1.0])]
    targets = source_targets(spark.createDataFrame(weights, "source string, size long, weight double"))
    got = mix(sized, targets).collect()
    assert sorted((str(r["id"]), r["size"]) for r in got) == sorted((str(i), n) for i, _, n in rows)
    taken, largest = defaultdict(int), defaultdict(int)
    for r in got:
        assert 0 <= r["copies"] <= 3 and r["source_size"] == sizes[r["source"]]
        rate = r["target"] / r["source_size"]
        assert not r["size"] or int(rate) <= r["copies"] <= int(rate) + 1
        taken[r["source"]] += r["copies"] * r["size"]
        largest[r["source"]] = max(largest[r["source"]], r["size"])
    for r in targets.collect():
        assert abs(taken[r["source"]] - r["target"]) <= largest[r["source"]] / 2 + 20
    again = mix(sized.repartition(5), targets).collect()
    assert sorted(map(str, again)) == sorted(map(str, got))


def test_ranks_follow_code_points(spark):
    names = ["b", "Z", "é", "a", None, "", "漢"]
    got = ranked(spark.createDataFrame([(n,) for n in names], "source string"), "source").collect()
    assert [r["source"] for r in sorted(got, key=lambda r: r["rank"])] == ["", "Z", "a", "b", "é", "漢", None]
    assert sorted(r["rank"] for r in got) == list(range(7))


def test_empty_table(spark):
    none = spark.createDataFrame([], "id long, source string, size long")
    assert mix(none, source_targets(none.selectExpr("source", "size", "1 as weight"))).collect() == []


def test_documents_are_repeated(spark):
    docs = spark.createDataFrame([(1, "a", "x"), (2, "b", None), (None, "c", "x")], "doc_id long, text string, source string")
    sized = docs.selectExpr("doc_id as id", "source", "10 as size")
    targets = spark.createDataFrame([("x", 20, 60.0), (None, 10, 20.0)], "source string, size long, target double")
    got = mix_documents(docs, sized, targets)
    assert got.columns == docs.columns
    assert sorted(r["text"] for r in got.collect()) == list("aaabbccc")
