"""Spelling variants: words that differ by one character, found through a dictionary of pairs of trie nodes.

Two tries hold all words, one read forward and one read backward.  Leaving out a character of a word splits it at a
node of the first trie, where its beginning ends, and one of the second, where its ending starts.  Words with one
character replaced have the same pair of nodes; a word with one character less has it at the gap between two of its
own characters.  Each node's number follows from its path alone, so the tries need no table of their own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trolley.llm.ranks import ranked
from trolley.session import cut_lineage

LETTERS = r"[A-Za-zÀ-ÿ]+"
LEAST_LENGTH = 6
LEAST_COUNT = 5
# A variant is at most a fifth as frequent as its form.
FORM_RATIO = 5
BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse
LETTERS_AT_ONCE = 1 << 18


def _pairs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The pairs of nodes around every character of a word and, with ``gap``, around every place between two.

    A node's number is a polynomial of the characters on its path, modulo 2**64.  ``first`` is false for a character
    that repeats the one before it: leaving out either gives the same word.
    """
    for batch in batches:
        stops = batch["word"].str.len().cumsum()
        for _, rows in batch.groupby(stops // LETTERS_AT_ONCE):
            lengths = rows["word"].str.len().to_numpy(np.int64)
            stop = np.cumsum(lengths)
            start = stop - lengths
            letters = np.frombuffer("".join(rows["word"]).encode("utf-32-le"), np.uint32).astype(np.uint64) + np.uint64(1)
            powers, inverse = (np.full(len(letters) + 1, base, np.uint64) for base in (BASE, pow(BASE, -1, 1 << 64)))
            powers[0] = inverse[0] = 1
            powers, inverse = np.multiply.accumulate(powers), np.multiply.accumulate(inverse)
            ahead = np.append(np.uint64(0), np.cumsum(letters * powers[:-1], dtype=np.uint64))
            back = np.append(np.uint64(0), np.cumsum(letters * inverse[:-1], dtype=np.uint64))
            first = np.append(True, letters[1:] != letters[:-1])
            first[start[lengths > 0]] = True
            for gap in (False, True):
                word = np.repeat(np.arange(len(rows)), lengths + gap)
                at = np.arange(len(word)) - (word if gap else 0)  # a word has one gap more than characters
                head = (ahead[at] - ahead[start[word]]) * inverse[start[word]]
                tail = (back[stop[word]] - back[at + (not gap)]) * powers[stop[word]]
                yield pd.DataFrame({
                    "head": head.view(np.int64), "tail": tail.view(np.int64), "rank": rows["rank"].to_numpy()[word],
                    "gap": gap, "first": True if gap else first,
                })


def near_words(words: DataFrame) -> DataFrame:
    """For each word that has near ones their number ``n_near`` and the lowest rank among them, ``nearest``.

    Takes distinct ``word`` and ``rank``.  Near words differ by one inserted, deleted or replaced character.  The words
    that share a pair of nodes differ in one character, so there are no more of them than letters.
    """
    placed = words.select("word", "rank").mapInPandas(_pairs, "head long, tail long, rank long, gap boolean, first boolean")
    members = F.collect_list(F.struct("rank", "gap", "first")).alias("members")
    shared = placed.groupBy("head", "tail").agg(members).where(F.size("members") > 1)

    def others(m: Column) -> Column:
        # two words that leave out a character are near; the one with a gap is near to those that leave out a first one
        near = F.filter("members", lambda o: (o["rank"] != m["rank"]) & ((~m["gap"] & ~o["gap"]) | (m["gap"] & o["first"] & ~o["gap"]) | (o["gap"] & m["first"] & ~m["gap"])))
        return F.struct(m["rank"].alias("rank"), F.size(near).alias("n_near"), F.array_min(F.transform(near, lambda o: o["rank"])).alias("nearest"))

    found = shared.select(F.inline(F.transform("members", others))).where("n_near > 0")
    return found.groupBy("rank").agg(F.sum("n_near").alias("n_near"), F.min("nearest").alias("nearest"))


def spelling_groups(words: DataFrame) -> DataFrame:
    """Lead every word to the spelling it is a variant of.

    Takes distinct ``word`` (not null) and its count ``n``.  A word's ``form`` is its most frequent near word (ties: the
    first in code-point order) if that is at least five times as frequent, else null; ``root`` is where following the
    forms ends, the word itself if it has none.  Returns ``word``, ``form``, ``root``, ``n``, ``n_near`` and ``form_n``.
    """
    # ranks stand for words, so that long ones are not copied for each of their characters
    words = cut_lineage(ranked(words.select("word", "n", (-F.col("n")).alias("_order")), "_order", "word").drop("_order"))
    near = near_words(words)
    other = words.select(F.col("rank").alias("nearest"), F.col("word").alias("form"), F.col("n").alias("form_n"))
    near = cut_lineage(near.join(words.select("rank", "n"), "rank").join(other, "nearest"))
    is_form = F.col("form_n") >= F.col("n") * FORM_RATIO
    near = near.select("rank", "n_near", *[F.when(is_form, F.col(c)).alias(c) for c in ("nearest", "form", "form_n")])
    # each round doubles the steps followed; a chain has few, as counts grow fivefold with each
    steps = near.where("nearest is not null").select("rank", F.col("nearest").alias("root"))
    moved = True
    while moved:
        onward = steps.select(F.col("rank").alias("root"), F.col("root").alias("next"))
        ahead = cut_lineage(steps.join(onward, "root", "left").select("rank", F.coalesce("next", "root").alias("root"), "next"))
        moved, steps = not ahead.where("next is not null").isEmpty(), ahead.select("rank", "root")
    roots = steps.join(words.select(F.col("rank").alias("root"), F.col("word").alias("root_word")), "root").select("rank", "root_word")
    out = words.join(near, "rank", "left").join(roots, "rank", "left")
    return out.select("word", "form", F.coalesce("root_word", "word").alias("root"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), "form_n")


def text_words(docs: DataFrame) -> DataFrame:
    """Every run of letters in the texts: ``doc_id`` and ``word``, with A to Z in lower case; null texts have none."""
    runs = F.regexp_extract_all("text", F.lit(LETTERS), F.lit(0))
    return docs.select("doc_id", F.explode(runs).alias("word")).withColumn("word", F.translate("word", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"))


def frequent_words(words: DataFrame) -> DataFrame:
    """``word`` and its count ``n``, for words of at least six characters that occur five times or more."""
    return words.where(F.length("word") >= LEAST_LENGTH).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= LEAST_COUNT)


def misspelled_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spelling groups of the words of all documents, after one occurrence in 199 has lost a character.

    The lost characters give every frequent word variants, as typing errors do; which ones they are follows from a
    checksum of the document's id and the word.
    """
    words = text_words(spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text"))
    check = F.crc32(F.concat(F.col("doc_id").cast("string"), F.lit(":"), F.col("word")))
    at = (check % F.length("word")).cast("int")
    typed = F.when(check % 199 == 0, F.concat(F.substring("word", F.lit(1), at), F.substring("word", at + 2, F.length("word")))).otherwise(F.col("word"))
    return spelling_groups(cut_lineage(frequent_words(words.select(typed.alias("word")))))
