"""Removal of passages that stand in an earlier document, by suffix sorting.

A passage is a string of 50 bytes.  Sorting the suffixes of all texts would bring equal passages together, but writes
many times the corpus.  As in induced sorting, only chosen suffixes are sorted, and the order of the others follows.

Every passage has an anchor: the 16 bytes in it with the smallest hash.  Consecutive passages with the same anchor form
a piece.  Pieces go to a shard by their anchor, in sorted order, through Spark's shuffle, which keeps its queues on disk.
Equal pieces are settled by their names (hashes) alone; that covers the inside of every repeated text.  Different pieces
around one anchor come from the edges of repeated texts.  There the suffixes that start at the anchor are sorted, with
the lengths of their common prefixes, and each step to the left induces the order of the suffixes one byte longer.

An anchor that is common to very many texts would make a shard that no task can hold.  It is found in a sample of the
documents first, and each passage around it becomes a piece of its own, which needs no sorting.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from hashlib import sha256
from itertools import islice

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trolley.llm.groups import whole_groups
from trolley.session import cut_lineage

LENGTH = 50
ANCHOR = 16
SPAN = LENGTH - ANCHOR + 1  # the anchors a passage can have, and the passages an anchor can have
# Text is cut in slices of this size, to bound the memory of a task.
SLICE = 1 << 20
# Pieces of so many bytes of text are brought in order at once.
BATCH = 1 << 22
# Anchors in more than LEAST_COMMON and one in COMMON of the sampled documents have their passages apart.
SAMPLE, COMMON, LEAST_COMMON = 32, 1000, 16
PLACE_BITS = 21
FACTOR = np.uint64(0x9E3779B97F4A7C15)


def power(n: int) -> np.uint64:
    return np.uint64(pow(int(FACTOR), n, 1 << 64))


def mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return h ^ (h >> np.uint64(29))


def cut_pieces(data: bytes, stops: np.ndarray) -> tuple[np.ndarray, ...]:
    """The pieces of texts that stand one after the other in ``data`` and end at ``stops``.

    Returns for each piece its first passage, its number of passages, the distance to the anchor, the anchor's hash and
    the hashes of all passages.  No passage crosses the end of a text.
    """
    count = len(data) - LENGTH + 1
    none = np.zeros(0, np.int64)
    if count <= 0:
        return none, none, none, none.view(np.uint64), none.view(np.uint64)
    h1 = np.frombuffer(data, np.uint8).astype(np.uint64) + np.uint64(1)
    h2 = h1[:-1] * power(1) + h1[1:]
    h4 = h2[:-2] * power(2) + h2[2:]
    h8 = h4[:-4] * power(4) + h4[4:]
    h16 = h8[:-8] * power(8) + h8[8:]
    anchor = mixed(h16)
    whole = (h16[:count] * power(16) + h16[16 : 16 + count]) * power(18) + h16[32 : 32 + count] * power(2) + h2[48 : 48 + count]
    # the place in the lower bits makes the leftmost of equal anchors the smallest
    low = (anchor >> np.uint64(PLACE_BITS) << np.uint64(PLACE_BITS)) | np.arange(len(anchor), dtype=np.uint64)
    for step in (1, 2, 4, 8, 16):
        low = np.minimum(low[:-step], low[step:])
    low = np.minimum(low[:count], low[SPAN - 32 : SPAN - 32 + count])
    at = (low & np.uint64((1 << PLACE_BITS) - 1)).astype(np.int64)
    text = np.searchsorted(stops, np.arange(count), side="right")
    inside = np.arange(count) + LENGTH <= stops[text]
    places = np.flatnonzero(inside)
    if not len(places):
        return none, none, none, none.view(np.uint64), none.view(np.uint64)
    begins = np.flatnonzero(np.append(True, (at[places[1:]] != at[places[:-1]]) | (text[places[1:]] != text[places[:-1]])))
    first = places[begins]
    return first, np.diff(np.append(begins, len(places))), at[first] - first, anchor[at[first]], whole


def slices(texts: list[bytes]) -> Iterator[tuple[bytes, np.ndarray, np.ndarray, np.ndarray]]:
    """Texts put together to slices of bounded size: the bytes, where texts end, which they are, where each starts in its text."""
    held, size = [], 0
    for number, text in enumerate(texts):
        for start in range(0, max(1, len(text) - LENGTH + 1), SLICE):
            part = text[start : start + SLICE + LENGTH - 1]  # a passage starts in one part only
            if held and size + len(part) > SLICE:
                yield b"".join(h[0] for h in held), *(np.array(x) for x in zip(*[(len(h[0]), h[1], h[2]) for h in held]))
                held, size = [], 0
            held.append((part, number, start))
            size += len(part)
    if held:
        yield b"".join(h[0] for h in held), *(np.array(x) for x in zip(*[(len(h[0]), h[1], h[2]) for h in held]))


def text_pieces(texts: list[bytes], common: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
    """For each slice: text number, first passage, number of passages, distance to the anchor, anchor, name."""
    for data, lengths, numbers, starts in slices(texts):
        stops = np.cumsum(lengths)
        first, size, ahead, anchor, whole = cut_pieces(data, stops)
        last = first + size - 1
        if len(common):
            apart = np.isin(anchor, common)
            each = np.repeat(np.arange(len(first)), np.where(apart, size, 1))
            step = np.arange(len(each)) - np.searchsorted(each, each)
            first, apart = first[each] + step, apart[each]
            last = np.where(apart, first, last[each])
            size, ahead = np.where(apart, 1, size[each]), ahead[each] - step
            anchor = np.where(apart, mixed(whole[first]), anchor[each]) if len(first) else anchor[each]
        name = mixed(whole[first] * power(3) + whole[last] * FACTOR + size.astype(np.uint64)) if len(first) else anchor
        text = np.searchsorted(stops, first, side="right")
        yield numbers[text], first - (stops - lengths)[text] + starts[text], size, ahead, anchor, name


def packed(start: np.ndarray, size: np.ndarray, ahead: np.ndarray) -> np.ndarray:
    """The place of a piece in one number: 6 bits each for its size and the distance to its anchor, the rest for its start."""
    return start << 12 | size << 6 | ahead


def encoded(texts: pd.Series) -> list[bytes]:
    return [(t or "").encode("utf-8", "surrogatepass") for t in texts]


def name_pieces(common: np.ndarray) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Rows ``anchor, name, doc, twin, at`` for all pieces.

    Of equal pieces in a batch only that of the first document needs to be compared with other batches.  The others are
    known to repeat it; they get the name -1 and anchors of their own, so that copies of a text are spread over all tasks.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for _, rows in batch.groupby(batch["text"].str.len().fillna(0).cumsum() // BATCH):
                doc, twin = rows["doc"].to_numpy(), rows["twin"].to_numpy()
                parts = [(doc[number], twin[number], packed(start, size, ahead), anchor, name) for number, start, size, ahead, anchor, name in text_pieces(encoded(rows["text"]), common)]
                ids, twins, at, anchor, name = (np.concatenate(p) for p in zip(*parts))
                name = (name >> np.uint64(33)).astype(np.int32)
                order = np.lexsort((ids, anchor ^ name.astype(np.uint64) << np.uint64(7)))
                ids, twins, at, anchor, name = (x[order] for x in (ids, twins, at, anchor, name))
                new = np.append(True, (name[1:] != name[:-1]) | (anchor[1:] != anchor[:-1]))[: len(ids)]
                repeats = ids > ids[np.flatnonzero(new)][np.cumsum(new) - 1] if len(ids) else new
                anchor = np.where(repeats, mixed(ids.view(np.uint64) * FACTOR + at.view(np.uint64)), anchor)
                yield pd.DataFrame({"anchor": anchor.view(np.int64), "name": np.where(repeats, -1, name), "doc": ids, "twin": twins, "at": at})

    return run


def _settle(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Pieces that repeat one of an earlier document, and with ``open`` those that need sorting, as others share their anchor."""
    for rows in whole_groups(batches, "anchor"):
        known = rows["name"] == -1
        yield rows[known].assign(open=False)
        rows = rows[~known]  # sorted by anchor, name and document
        if rows.empty:
            continue
        anchor, name, doc = (rows[c].to_numpy() for c in ("anchor", "name", "doc"))
        new_anchor = np.append(True, anchor[1:] != anchor[:-1])
        new_name = new_anchor | np.append(True, name[1:] != name[:-1])
        repeats = doc > doc[np.flatnonzero(new_name)][np.cumsum(new_name) - 1]
        begins = np.flatnonzero(new_anchor)
        names = np.add.reduceat(new_name.astype(np.int64), begins)
        several = (names > 1) & (np.minimum.reduceat(doc, begins) < np.maximum.reduceat(doc, begins))
        unsettled = ~repeats & several[np.cumsum(new_anchor) - 1]
        yield rows[repeats | unsettled].assign(open=unsettled[repeats | unsettled])


def _open_suffixes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The bytes of unsettled pieces, from the anchor on and, reversed, before it."""
    for batch in batches:
        for _, rows in batch.groupby(batch["text"].str.len().cumsum() // BATCH):
            counts = rows["at"].map(len).to_numpy()
            at = np.concatenate(list(rows["at"]))
            right, left = [], []
            cuts = zip((at >> 12).tolist(), (at >> 6 & 63).tolist(), (at & 63).tolist())
            for text, count in zip(encoded(rows["text"]), counts.tolist()):
                for start, size, ahead in islice(cuts, count):
                    right.append(text[start + ahead : start + size + LENGTH - 1])
                    left.append(text[start : start + ahead][::-1])
            doc, twin = (np.repeat(rows[c].to_numpy(), counts) for c in ("doc", "twin"))
            yield pd.DataFrame({"anchor": np.concatenate(list(rows["anchor"])), "suffix": right, "before": left, "doc": doc, "twin": twin, "at": at})


def _induce(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Sorted suffixes in; passages that also start in an earlier document out, in the form of pieces of size 1.

    ``common[i]`` is the length of the prefix that suffix i shares with the one sorted before it.
    """
    for rows in whole_groups(batches, "anchor"):
        anchor, doc, twin, at = (rows[c].to_numpy() for c in ("anchor", "doc", "twin", "at"))
        lengths, before = rows["suffix"].str.len().to_numpy(), rows["before"].str.len().to_numpy()
        suffix = np.frombuffer(b"".join(s[:LENGTH].ljust(LENGTH, b"\0") for s in rows["suffix"]), np.uint8).reshape(-1, LENGTH)
        left = np.frombuffer(b"".join(s.ljust(SPAN, b"\0") for s in rows["before"]), np.uint8).reshape(-1, SPAN)
        differs = np.pad(suffix[1:] != suffix[:-1], ((0, 0), (0, 1)), constant_values=True)
        common = np.append(0, np.minimum(differs.argmax(axis=1), np.minimum(lengths[1:], lengths[:-1])))
        group = np.cumsum(np.append(True, anchor[1:] != anchor[:-1]))
        common[np.append(True, group[1:] != group[:-1])] = 0
        order, step = np.arange(len(rows)), 0
        while True:
            # suffixes start ``step`` bytes before the anchor; those too short for a passage share less than its length
            heads = np.flatnonzero(common < LENGTH)
            first = np.minimum.reduceat(doc[order], heads)[np.cumsum(common < LENGTH) - 1]
            found = order[(doc[order] > first) & (lengths[order] + step >= LENGTH)]
            start = (at[found] >> 12) + (at[found] & 63) - step
            yield pd.DataFrame({"doc": doc[found], "twin": twin[found], "at": packed(start, np.int64(1), np.int64(0))})
            longer = np.flatnonzero(before[order] > step)
            if not len(longer):
                break
            # one queue for each group and byte, in which suffixes keep their order
            queue = group[order[longer]].astype(np.int64) << 8 | left[order[longer], step]
            longer = longer[by := np.argsort(queue, kind="stable")]
            same = np.append(False, queue[by][1:] == queue[by][:-1])
            pairs = np.column_stack((longer[:-1] + 1, longer[1:] + 1))[same[1:]]
            shared = np.zeros(len(longer), np.int64)
            if len(pairs):
                padded = np.append(common, 0)
                shared[same] = np.minimum.reduceat(padded, pairs.ravel())[::2] + 1
            order, common, step = order[longer], np.minimum(shared, LENGTH), step + 1


def keyed(docs: DataFrame) -> DataFrame:
    """``doc`` stands for the document in comparisons, null before all others; ``twin`` numbers different texts of one id."""
    doc = F.coalesce("doc_id", F.lit(-(1 << 63))).alias("doc")
    texts = docs.select("doc_id", doc, "text")
    tags = docs.select(doc, F.xxhash64("text").alias("tag"))
    repeated = tags.groupBy("doc").agg(F.min("tag").alias("low"), F.max("tag").alias("high")).where("low <> high").select("doc")
    if repeated.isEmpty():
        return texts.withColumn("twin", F.lit(0))
    twins = cut_lineage(tags.join(repeated, "doc", "left_semi").distinct().withColumn("twin", F.row_number().over(Window.partitionBy("doc").orderBy("tag"))))
    numbered = texts.withColumn("tag", F.xxhash64("text")).join(twins, ["doc", "tag"], "left")
    return numbered.select("doc_id", "doc", "text", F.coalesce("twin", F.lit(0)).alias("twin"))


def common_anchors(texts: DataFrame) -> np.ndarray:
    """Anchors that occur in more than one of ``COMMON`` documents, by a sample; their number is bounded by that share."""

    def anchors(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for number, _, _, _, anchor, _ in text_pieces(encoded(batch["text"]), np.zeros(0, np.uint64)):
                yield pd.DataFrame({"anchor": anchor.view(np.int64), "number": number}).drop_duplicates()[["anchor"]]

    sample = texts.where(F.pmod(F.xxhash64("doc"), F.lit(SAMPLE)) == 0)
    least = sample.count() // COMMON + LEAST_COMMON
    found = sample.mapInPandas(anchors, "anchor long").groupBy("anchor").count().where(F.col("count") > least)
    return np.array([r["anchor"] for r in found.select("anchor").collect()], np.int64).view(np.uint64)


def repeated_passages(texts: DataFrame) -> DataFrame:
    """Every place where a passage of 50 bytes starts that also starts in a document with a smaller id.

    Takes the columns of ``keyed``; returns ``doc``, ``twin`` and ``pieces``, an array of runs of such places, each as in
    ``packed``.
    """
    form = "anchor long, name int, doc long, twin int, at long"
    named = texts.select("doc", "twin", "text").mapInPandas(name_pieces(common_anchors(texts)), form)
    named = named.repartition("anchor").sortWithinPartitions("anchor", "name", "doc")
    settled = cut_lineage(named.mapInPandas(_settle, form + ", open boolean"))
    unsettled = settled.where("open").groupBy("doc", "twin").agg(F.collect_set(F.struct("anchor", "at")).alias("pieces"))
    unsettled = unsettled.select("doc", "twin", "pieces.anchor", "pieces.at")
    # all columns are kept, so that Spark uses the texts it has shuffled here once more for the result
    suffixes = texts.join(unsettled, ["doc", "twin"]).mapInPandas(_open_suffixes, "anchor long, suffix binary, before binary, doc long, twin int, at long")
    induced = suffixes.repartition("anchor").sortWithinPartitions("anchor", "suffix").mapInPandas(_induce, "doc long, twin int, at long")
    found = settled.where("not open").select("doc", "twin", "at").unionByName(induced)
    return found.groupBy("doc", "twin").agg(F.collect_list("at").alias("pieces"))


def kept_parts(text: bytes, pieces: np.ndarray | None) -> list[bytes]:
    """What is left of a text without the passages that start in ``pieces``, in parts; a part ends where bytes are removed."""
    if pieces is None or not len(pieces):
        return [text]
    change = np.zeros(len(text) + 1, np.int64)
    start = pieces >> 12
    np.add.at(change, start, 1)
    np.add.at(change, start + (pieces >> 6 & 63) + LENGTH - 1, -1)
    removed = np.cumsum(change) > 0
    edges = np.flatnonzero(np.diff(removed.astype(np.int8), prepend=0))
    return [text[a:b] for a, b in zip([0, *edges[1::2].tolist()], [*edges[::2].tolist(), len(text)])]


def without_passages(docs: DataFrame, finish: Callable[[bytes, list[bytes]], tuple], form: str) -> DataFrame:
    """Apply ``finish`` to every text and the parts that are left of it; returns ``doc_id`` and the columns of ``form``."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = [c.split()[0] for c in form.split(", ")]
        for batch in batches:
            rows = [finish(text, kept_parts(text, pieces)) for text, pieces in zip(encoded(batch["text"]), batch["pieces"])]
            yield pd.DataFrame(rows, columns=names).assign(doc=batch["doc"].to_numpy())[["doc", *names]]

    texts = keyed(docs.select(F.col("doc_id").cast("long"), "text"))
    done = texts.join(repeated_passages(texts), ["doc", "twin"], "left").mapInPandas(run, f"doc long, {form}")
    return done.select(F.when(F.col("doc") != -(1 << 63), F.col("doc")).alias("doc_id"), *done.columns[1:])


def remove_passages(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``text`` without passages that an earlier document has; null texts become empty.

    Takes ``doc_id`` (a number) and ``text``.  A null id counts as the smallest; rows that share an id are one document.
    Characters that are cut in two by a removal leave no valid text; what remains of them is dropped.
    """
    return without_passages(docs, lambda text, parts: (b"".join(parts).decode("utf-8", "ignore"),), "text string")


def passage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """For all documents: bytes, removed bytes, removed runs, and the digest of what is left."""

    def report(text: bytes, parts: list[bytes]) -> tuple:
        left = b"".join(parts)
        return len(text), len(text) - len(left), len(parts) - 1, sha256(left).hexdigest()

    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return without_passages(docs, report, "n_bytes long, n_removed long, n_spans long, kept_sha256 string")
