"""Coding of integers, token ids and files: exact round trips."""

import os

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cohortlens.llm import simple8b
from cohortlens.llm.token_files import Encoder, read_tokens, write_tokens
from cohortlens.session import shared_dir

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
TEXTS = [None, "", " ", "a", "It's here, isn't it?", " lead", "trail ", "two  blanks", "line\nbreak\n\nand more",
         "tab\tand\x0bothers\x85x", "wide  space", "wide  space", " em", "<|endoftext|> is <|endoftext|>text",
         "Éè çñ ß 漢字 emoji 🙂🙂 ok", "same same same", "9,999 !!! ???", "word " * 5000 + "end", "\x1c\x1f fs us", "a b c"]


@settings(max_examples=60, deadline=None)
@given(st.lists(st.one_of(st.integers(0, 3), st.integers(0, 50_000), st.integers(0, 2**64 - 1)), max_size=1300))
def test_integers_round_trip(values):
    values = np.array(values, np.uint64)
    words, offsets, escapes = simple8b.encode(values)
    assert (simple8b.decode(words, offsets, escapes, len(values)) == values).all()


def test_small_integers_take_little_room():
    words, _, _ = simple8b.encode(np.ones(60_000, np.uint64))
    assert len(words) <= 60_000 / 60 * 1.1


@pytest.mark.parametrize("most_words", [0, 1000])
def test_cached_ids_match_the_tokenizer(most_words):
    encoder = Encoder(FILE, most_words)
    want = [encoder.tokenizer.encode(t or "", add_special_tokens=False).ids + [0] for t in TEXTS]
    for _ in range(2):
        ids, counts = encoder.encode(pa.array(TEXTS), 0)
        assert [part.tolist() for part in np.split(ids, np.cumsum(counts)[:-1])] == want


def test_files_round_trip_in_id_order(spark):
    rows = [(i * 7 % 1000, TEXTS[i % len(TEXTS)], i) for i in range(400)] + [(None, "no id", 0), (7, "again", 0)]
    path = f"{shared_dir(spark)}/tokens-round-trip"
    write_tokens(spark.createDataFrame(rows, "doc_id long, text string, file int"), path, FILE)
    got = sorted(read_tokens(spark, path).collect(), key=lambda r: r["start"])
    encoder, start = Encoder(FILE), 0
    order = sorted(rows, key=lambda r: (r[0] is not None, r[0], r[1] is not None, (r[1] or "").encode()))
    assert [r["doc_id"] for r in got] == [r[0] for r in order]
    for r, (_, text, _) in zip(got, order):
        ids = encoder.tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        assert (r["start"], r["n_tokens"]) == (start, len(ids))
        assert np.frombuffer(r["ids"], "<u4").tolist() == ids
        start += len(ids)


def test_empty_table(spark):
    path = f"{shared_dir(spark)}/tokens-empty"
    write_tokens(spark.createDataFrame([], "doc_id long, text string"), path, FILE)
    assert read_tokens(spark, path).collect() == []
