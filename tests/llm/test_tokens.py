"""Encoding and decoding against the tokenizers library."""

import os
import random

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from trolley.llm import tokens

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_transducer_numbers_its_words():
    rng = random.Random(1)
    words = sorted({bytes(rng.choices(b"abst", k=rng.randint(1, 7))) + rng.choice([b"", b"ing", b"ed"]) for _ in range(800)})
    table = tokens.compile_words(words)
    asked = [*words, b"x", b"abq", words[5] + b"zz", b"a" * 30]
    data, sizes = np.frombuffer(b"".join(asked), np.uint8), np.array([len(w) for w in asked])
    place = {w: k for k, w in enumerate(words)}
    assert tokens.look_up(table, data, np.cumsum(sizes) - sizes, sizes).tolist() == [place.get(w, -1) for w in asked]
    assert len(table) < sum(map(len, words)) / 3  # beginnings and endings are shared


@pytest.fixture(scope="module")
def vocabulary():
    return tokens.Vocabulary(PATH)


def test_round_trip_and_same_ids(spark, vocabulary):
    rng = random.Random(2)
    odd = [None, "", " ", "  \n ", "it's  we'LL don't!!'s", "a  <|endoftext|>  b<|endoftext|>", "<|endoftext", "naïve Ünïcode 漢字 🙂🙂 ١٢٣",
           "x" * 50_000, "the cat " * 40_000, "tab\tand\r\nline \x00     end", "﻿word", "1234567 3.14 $5"]
    words = "the of and house ñandú straße don't 12 ... \n\n  ".split(" ")
    texts = odd + [rng.choice(["", " "]).join(rng.choices([*words, " "], k=rng.randint(1, 80))) for _ in range(300)]
    rows = list(enumerate(texts)) + [(0, None), (5, texts[5])]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("ids", F.lit("replaced")).withColumn("piece", F.lit(1))
    found = tokens.encode_documents(docs, vocabulary)
    found = found.withColumn("back", tokens.decode(vocabulary, F.col("ids"))).collect()
    assert len(found) == len(rows)
    library = Tokenizer.from_file(PATH)
    for r in found:
        assert r.ids == library.encode(texts[r.doc_id] or "", add_special_tokens=False).ids
        assert r.back == (texts[r.doc_id] or "")


def test_all_words_are_merged_in_one_call(vocabulary, monkeypatch):
    library, calls, encode = Tokenizer.from_file(PATH), [], tiktoken.Encoding.encode_ordinary
    monkeypatch.setattr(tiktoken.Encoding, "encode_ordinary", lambda self, text: calls.append(1) or encode(self, text))
    merge = vocabulary.merger()
    for words in [[], ["a"], [" unseen", "\n\n", "漢字", "x" * 3000, " zzyzx", "\x01"], [" with", "\x00\x00", "mark"]]:
        calls.clear()
        ids, sizes = merge(words)
        assert [part.tolist() for part in np.split(ids, np.cumsum(sizes))[:-1]] == [library.encode(word).ids for word in words]
        assert len(calls) == (len(words) if "\x00\x00" in words else 1)


def test_decoding_parts_of_letters(spark, vocabulary):
    ids = Tokenizer.from_file(PATH).encode("🙂é").ids
    rows = [(ids[:1],), (ids[1:],), (None,), ([],), ([50256],)]
    found = [r[0] for r in spark.createDataFrame(rows, "ids array<int>").select(tokens.decode(vocabulary, F.col("ids"))).collect()]
    assert found == [Tokenizer.from_file(PATH).decode(r[0] or [], skip_special_tokens=False) for r in rows]


def test_empty_table(spark, vocabulary):
    assert tokens.encode_documents(spark.createDataFrame([], "doc_id long, text string"), vocabulary).count() == 0
