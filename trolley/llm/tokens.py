"""Byte-pair encoding and decoding, with a transducer for the frequent words.

Most words of a corpus are among a few thousand.  They are compiled into a minimal acyclic transducer: an automaton
that shares the beginnings and the endings of words and numbers each word on the way, which gives its token ids.  All
words of a batch walk through it together, byte by byte.  The automaton is one file that the workers of a machine map
into memory.  Words that it lacks are merged by the rules of the vocabulary, so the result never depends on it.
"""

from __future__ import annotations

import io
import json
import os
import uuid

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trolley.session import ensure_checkpoint_dir

# How byte-level vocabularies of this kind split text into words; letters come first, as most words are of them.
WORD = r""" ?\p{L}+|'(?:[stmd]|re|ve|ll)| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Bytes of text, or tokens, that are worked on at once.
PART_SIZE = 1 << 21


def byte_letters() -> dict[str, int]:
    """The letters by which a vocabulary file writes bytes: printable Latin-1 stands for itself, the rest follows U+0100."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(rest)}


class Vocabulary:
    """A byte-level BPE vocabulary: the bytes of each id, the merge rules, and the special tokens of a tokenizer file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            content = json.load(file)
        letters = byte_letters()
        as_bytes = lambda token: bytes(letters[c] for c in token)
        ids = {as_bytes(token): i for token, i in content["model"]["vocab"].items()}
        merges = [m.split(" ") if isinstance(m, str) else m for m in content["model"]["merges"]]
        ranked = [bytes([b]) for b in range(256)] + [as_bytes(a + b) for a, b in merges]
        self.ids = [ids[token] for token in dict.fromkeys(ranked)]
        self.ranks = {token: rank for rank, token in enumerate(dict.fromkeys(ranked))}
        self.special = {t["content"]: t["id"] for t in content["added_tokens"]}
        self.tokens = {i: token for token, i in ids.items()} | {i: text.encode() for text, i in self.special.items()}

    def merger(self):
        """A function from a list of words to the ids of them all, in one array, and the number of ids of each word."""
        rules = lambda pattern: tiktoken.Encoding("words", pat_str=pattern, mergeable_ranks=self.ranks, special_tokens={})
        one, many, ids = rules(r"(?s:.+)"), rules(r"[^\x00]+|\x00"), np.array(self.ids, np.int32)

        def merge(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
            whole = "".join(f"{word}\0" for word in words)
            if whole.count("\0") > len(words):  # a word has the mark that ends words here
                ranks = [one.encode_ordinary(word) for word in words]
                return ids[np.array([rank for word in ranks for rank in word], np.int64)], np.array([len(word) for word in ranks], np.int64)
            found = np.array(many.encode_ordinary(whole), np.int64)  # the rank of a single byte is its value
            return ids[found[found > 0]], np.diff(np.flatnonzero(found == 0), prepend=-1) - 1

        return merge


def compile_words(words: list[bytes]) -> np.ndarray:
    """The minimal acyclic automaton of sorted, distinct, non-empty words, as a table of states and bytes.

    An entry holds the next state (upper half; 0: none) and how many words of the state sort before that byte (lower
    half).  Column 256 is 1 where a word ends.  State 1 is the start.  The counts met on the way of a word, and one for
    each word that ends before it does, add up to its position in the list.
    """
    rows, sizes, known = [None, None], [0, 0], {}

    def freeze(node: tuple[bool, dict]) -> int:
        key = node[0], tuple(node[1].items())
        if key not in known:
            known[key] = len(rows)
            rows.append(key)
            sizes.append(node[0] + sum(sizes[s] for s in node[1].values()))
        return known[key]

    path: list[list] = [[False, {}]]  # the nodes of the latest word, which may still get more arcs

    def close(depth: int, word: bytes) -> None:
        while len(path) > depth + 1:
            done = path.pop()
            path[-1][1][word[len(path) - 1]] = freeze(done)

    latest = b""
    for word in words:
        shared = len(os.path.commonprefix([latest, word]))
        close(shared, latest)
        path.extend([False, {}] for _ in word[shared:])
        path[-1][0], latest = True, word
    close(0, latest)
    rows[1] = path[0][0], tuple(path[0][1].items())
    table = np.zeros((len(rows), 257), np.int64)
    for state, (ends, arcs) in enumerate(rows[1:], 1):
        before = table[state, 256] = int(ends)
        for byte, target in arcs:
            table[state, byte] = target << 32 | before
            before += sizes[target]
    return table


def look_up(table: np.ndarray, data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """For words given by where they start in ``data`` and their sizes, the position of each in the list, or -1."""
    found, states = np.zeros(len(starts), np.int64), np.ones(len(starts), np.int64)
    going, step = np.arange(len(starts)), 0
    while len(going):
        arcs = table[states[going], data[starts[going] + step]]
        states[going] = arcs >> 32
        found[going] += arcs & 0xFFFFFFFF
        step += 1
        going = going[(arcs != 0) & (sizes[going] > step)]
    return np.where(table[states, 256] == 1, found, -1)


def spans(flat: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The concatenated pieces of ``flat`` with these starts and sizes."""
    ends = np.cumsum(sizes)
    return flat[np.repeat(starts - ends + sizes, sizes) + np.arange(ends[-1] if len(ends) else 0)]


def in_parts(column: pa.Array, sizes: np.ndarray, most: int, convert) -> pa.Array:
    """Convert a column a few rows at a time, so that the sizes of a part add up to about ``most``."""
    parts = np.cumsum(sizes) // most
    cuts = [0, *(np.flatnonzero(np.diff(parts)) + 1).tolist(), len(column)]
    return pa.concat_arrays([convert(column.slice(a, b - a)) for a, b in zip(cuts, cuts[1:])])


def frequent_words(texts: DataFrame, words: int = 10_000, tracked: int = 30_000) -> list[str]:
    """The most frequent pieces between spaces in all of ``text``, each with the space before it.

    They are counted in sketches of at most ``tracked`` pieces, so memory doesn't grow with the corpus.
    """
    pieces = texts.select(F.explode(F.split("text", " ")).alias("piece")).where("piece <> ''")
    top = pieces.agg(F.expr(f"approx_top_k(piece, {words}, {tracked})").alias("top")).first().top
    return [f" {item.item}" for item in top or []]


class Encoder:
    """Encodes texts with a vocabulary; ``words`` are compiled into the transducer, which is shared as a file."""

    def __init__(self, spark: SparkSession, vocabulary: Vocabulary, words: list[str]):
        split, merge = regex.compile(WORD), vocabulary.merger()
        words = [w for w in words if split.fullmatch(w)]
        merged, lengths = merge(words)
        known = dict(zip([w.encode() for w in words], np.split(merged, np.cumsum(lengths))))
        known |= {text.encode(): [i] for text, i in vocabulary.special.items()}
        listed = sorted(known)
        self.vocabulary = vocabulary
        self.ids = np.array([i for w in listed for i in known[w]], np.int32)
        self.sizes = np.array([len(known[w]) for w in listed], np.int64)
        self.file = f"words-{uuid.uuid4().hex}.npy"
        content = io.BytesIO()
        np.save(content, compile_words(listed))
        path = spark._jvm.org.apache.hadoop.fs.Path(f"{ensure_checkpoint_dir(spark)}/{self.file}")
        out = path.getFileSystem(spark._jsc.hadoopConfiguration()).create(path)
        out.write(bytearray(content.getvalue()))
        out.close()
        spark.sparkContext.addFile(path.toString())

    def encode(self, text: Column) -> Column:
        """The token ids of a whole text, as an array; none for a text that is null or empty."""
        vocabulary, ids, sizes, file = self.vocabulary, self.ids, self.sizes, self.file
        special = list(vocabulary.special)
        opened: dict = {}

        @F.arrow_udf("array<int>")
        def token_ids(texts: pa.Array) -> pa.Array:
            if not opened:
                opened.update(table=np.load(SparkFiles.get(file), mmap_mode="r"), merge=vocabulary.merger(), split=regex.compile(WORD))
            convert = lambda some: encode_texts(some, opened["table"], ids, sizes, opened["split"], special, opened["merge"])
            lengths = pc.binary_length(texts.fill_null("")).to_numpy(zero_copy_only=False)
            return in_parts(texts, lengths.astype(np.int64), PART_SIZE, convert)

        return token_ids(text)


def encode_texts(texts: pa.Array, table: np.ndarray, ids: np.ndarray, sizes: np.ndarray, split, special: list[str], merge) -> pa.Array:
    """Token ids of each text: words found in the transducer take theirs from ``ids``, others are merged once a batch."""
    texts = texts.fill_null("").to_pylist()
    words, counts = [], []
    for text in texts:
        before = len(words)
        if any(token in text for token in special):
            for piece in regex.splititer("(" + "|".join(map(regex.escape, special)) + ")", text):
                words += [piece] if piece in special else split.findall(piece)
        else:
            words += split.findall(text)
        counts.append(len(words) - before)
    whole = "".join(texts)
    chars = np.frombuffer(whole.encode("utf-32-le"), np.uint32)
    byte_ends = np.append(0, np.cumsum(1 + (chars > 0x7F) + (chars > 0x7FF).astype(np.int64) + (chars > 0xFFFF)))
    ends = byte_ends[np.cumsum(np.fromiter(map(len, words), np.int64, len(words)))]
    starts = np.append(0, ends[:-1]) if len(ends) else ends
    found = look_up(table, np.frombuffer(whole.encode(), np.uint8), starts, ends - starts)
    unseen: dict[str, int] = {}
    for k in np.flatnonzero(found < 0).tolist():
        found[k] = len(sizes) + unseen.setdefault(words[k], len(unseen))
    merged, lengths = merge(list(unseen))
    flat, sizes = np.append(ids, merged), np.append(sizes, lengths)
    begins = np.cumsum(sizes) - sizes
    token_ends = np.append(0, np.cumsum(sizes[found]))
    offsets = token_ends[np.append(0, np.cumsum(counts, dtype=np.int64))]
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(spans(flat, begins[found], sizes[found]), pa.int32()))


def decode(vocabulary: Vocabulary, ids: Column) -> Column:
    """The text of an array of token ids, special tokens included; bytes that are no UTF-8 become U+FFFD."""
    last = max(vocabulary.tokens)
    tokens = [vocabulary.tokens.get(i, b"") for i in range(last + 1)]
    flat = np.frombuffer(b"".join(tokens), np.uint8)
    sizes = np.array([len(t) for t in tokens], np.int64)
    begins = np.cumsum(sizes) - sizes

    def join_tokens(lists: pa.Array) -> pa.Array:
        flat_ids, lengths = lists.flatten().to_numpy(zero_copy_only=False), lists.value_lengths().to_numpy(zero_copy_only=False)
        data = spans(flat, begins[flat_ids], sizes[flat_ids]).tobytes()
        ends = np.append(0, np.cumsum(sizes[flat_ids]))[np.append(0, np.cumsum(lengths, dtype=np.int64))].tolist()
        return pa.array([data[a:b].decode("utf-8", "replace") for a, b in zip(ends, ends[1:])], pa.string())

    @F.arrow_udf("string")
    def texts(lists: pa.Array) -> pa.Array:
        lists = lists.fill_null([])
        return in_parts(lists, lists.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64), PART_SIZE, join_tokens)

    return texts(ids)


def encode_documents(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add ``ids``, the token ids of each whole ``text``, to the documents; any column of that name is replaced."""
    words = frequent_words(docs)
    return docs.withColumn("ids", Encoder(docs.sparkSession, vocabulary, words).encode(F.col("text")))


def token_digests(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Encode and decode every document: the number of its tokens, and checksums of the ids and of the decoded text.

    ``tokenizer`` is a byte-level tokenizer file, by default ``byte_bpe_50k.json`` in the folder ``TOKENIZER_DIR``.
    """
    vocabulary = Vocabulary(tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return encode_documents(docs, vocabulary).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2(decode(vocabulary, F.col("ids")), 256).alias("decoded_sha256"),
    )
