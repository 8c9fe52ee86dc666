"""Removal of lines that repeat an earlier line of the corpus, word for word or nearly so.

This is an exact set-similarity join.  A line's tokens are its runs of five words, and two lines match if they share at
least 0.8 of their tokens.  With the tokens of every line in one order, rare ones first, matching lines must share a
token among their first fifth.  Only those prefixes are joined, and only pairs that can still match by their sizes and
by where the token stands are compared.

A run of words is at most as frequent as its first word, so the counts of words give the order.  They are kept in a
table of fixed size, by hash; the order decides how much is compared, never what is found.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trolley.llm.groups import pair_cells
from trolley.session import cut_lineage, release

SHINGLE_WORDS = 5
# Matching lines share at least 4 of 5 tokens.
SHARED, OF = 4, 5
COUNT_BITS = 12
# A line counts as common if it is more than one in so many.
COMMON_LINES = 10_000
# Lines that share a token with more others than this are compared by a second order of tokens.
CROWD = 200


def plain(text: Column) -> Column:
    """The text in lower case, with spaces for all white space but line ends: splitting at one character is quickest."""
    text = F.lower(text)
    for other in "\t\r\v\f":
        text = F.replace(text, F.lit(other), F.lit(" "))
    return text


def text_lines(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``line_no`` (from 0) and ``line``, in plain form."""
    # the outer form, as for the inner one Spark adds a filter that splits the text once more
    return docs.select("doc_id", F.posexplode_outer(F.split(plain(F.col("text")), "\n")).alias("line_no", "line")).where("line_no is not null")


def place(at: Column) -> Column:
    """Document and line number of ``at``, which also holds the line's content."""
    return F.struct(at["doc_id"].alias("doc_id"), at["line_no"].alias("line_no"))


def words_of(line: Column) -> Column:
    return F.array_remove(F.split(line, " "), "")


def word_order(docs: DataFrame) -> Column:
    """The order of all words by how often they occur, as an array by word hash: 0 for the rarest."""
    text = F.replace(plain(F.col("text")), F.lit("\n"), F.lit(" "))
    words = docs.select(F.explode_outer(F.split(text, " ")).alias("word"))
    counted = words.groupBy(bucket(F.xxhash64("word")).alias("bucket")).count()
    order = [0] * (1 << COUNT_BITS)
    for place, row in enumerate(sorted(counted.collect(), key=lambda r: (r["count"], r["bucket"]))):  # one row a bucket
        order[row["bucket"]] = place
    return F.split(F.lit(",".join(map(str, order))), ",").cast("array<bigint>")


def bucket(word_hash: Column) -> Column:
    return word_hash.bitwiseAND(F.lit((1 << COUNT_BITS) - 1)).cast("int")


def line_tokens(words: Column, order: Column) -> Column:
    """Hashes of the distinct runs of five words, rare ones first; a shorter line is one token.

    The upper bits of a token are the place of its first word in the order of words.
    """

    def tokens(hashes: Column) -> Column:
        def token(i: Column) -> Column:
            run = F.xxhash64(*[F.get(hashes, i + n) for n in range(SHINGLE_WORDS)])
            place = F.shiftleft(F.get(order, bucket(F.get(hashes, i))), 63 - COUNT_BITS)
            return F.coalesce(place.bitwiseOR(F.shiftrightunsigned(run, COUNT_BITS + 1)), F.lit(0))  # arrays without nulls sort faster

        return F.transform(F.sequence(F.lit(0), F.greatest(F.size(hashes) - SHINGLE_WORDS, F.lit(0))), token)

    # an array of one, so that the hashes are made once for a line and not for each of its tokens
    made = F.transform(F.array(F.transform(words, lambda w: F.xxhash64(w))), tokens)
    return F.sort_array(F.array_distinct(F.flatten(made)))


def prefix_size(size: Column) -> Column:
    return size - F.ceil(size * SHARED / OF).cast("int") + 1


def matching(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Those of the ``pairs`` (``content``, ``earlier``) that share enough tokens, by the token ``sets`` of contents."""
    mine = sets.select("content", F.col("tokens").alias("_mine"))
    other = sets.select(F.col("content").alias("_content"), F.col("tokens").alias("_other"))
    both = F.size(F.array_intersect("_mine", "_other"))
    compared = pairs.join(mine, "content").join(other, F.col("earlier.content") == F.col("_content"))
    return compared.where(both * (SHARED + OF) >= (F.size("_mine") + F.size("_other")) * SHARED).select("content", "earlier")


def earliest_matches(rows: DataFrame, token_sets: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """For each content that matches an earlier one, the earliest such: ``content``, ``earlier`` (``first``, ``content``).

    ``rows`` has the tokens that the prefixes of different contents share: ``content``, ``first`` (where it occurs first),
    ``size``, ``place`` and ``token``; ``token_sets`` returns ``content`` and ``tokens`` of the lines at given places.  Each content is compared
    with the earliest that shares a token of its prefix.  If they match, no other can be earlier; so a group of near
    copies costs one comparison each.  Only the contents left over are compared with all that share a token, a common
    token being dealt to cells of bounded size.
    """
    sets = cut_lineage(token_sets(rows.select("first").distinct()), bucket_by=["content"])  # so that joins need not shuffle them
    heads = rows.groupBy("token").agg(F.min(F.struct("first", "content")).alias("earlier"))
    nearest = rows.join(heads, "token").where(place(F.col("earlier.first")) < place(F.col("first"))).groupBy("content").agg(F.min("earlier").alias("earlier"))
    nearest = cut_lineage(nearest)
    found = cut_lineage(matching(nearest, sets))

    is_open = nearest.join(found, "content", "left_anti").select("content", F.lit(True).alias("open"))
    marked = cut_lineage(rows.join(is_open, "content", "left"))
    crowded = cut_lineage(marked.groupBy("token").agg(F.count("*").alias("sharers"), F.max("open").alias("open")).where((F.col("sharers") > CROWD) & F.col("open")).select("token"))
    pairs = [candidates(marked.join(crowded, "token", "left_anti"))]
    if not crowded.isEmpty():
        members = marked.join(crowded, "token", "left_semi").select("content", "first", "open").distinct()
        listed = cut_lineage(members.join(sets, "content").select("content", F.explode("tokens").alias("token")))
        pairs.append(candidates(rarest_tokens(members, listed)))
        release(listed)
    compared = matching(reduce(DataFrame.union, pairs).distinct(), sets)
    matches = cut_lineage(found.unionByName(compared.groupBy("content").agg(F.min("earlier").alias("earlier"))))
    release(sets, nearest, found, marked, crowded, *pairs)
    return matches


def rarest_tokens(members: DataFrame, listed: DataFrame) -> DataFrame:
    """Prefixes by how many of the ``members`` have each token, for those that share a crowded one; ``listed`` has their tokens.

    The order of words puts some tokens first that very many lines share.  Any order of all tokens finds every match, so
    lines that have such a token in common are compared by a second one, which follows the counts of the tokens themselves.
    """
    counted = listed.join(listed.groupBy("token").agg(F.count("*").alias("sharers")), "token")
    ordered = counted.groupBy("content").agg(F.array_sort(F.collect_list(F.struct("sharers", "token"))).alias("ordered")).withColumn("size", F.size("ordered"))
    prefix = F.slice("ordered", F.lit(1), prefix_size(F.col("size")))
    placed = ordered.select("content", "size", F.posexplode(prefix).alias("place", "at")).where("at.sharers > 1")
    return placed.select("content", "size", "place", "at.token").join(members.select("content", "first", "open"), "content")


def candidates(rows: DataFrame) -> DataFrame:
    """Pairs of an ``open`` content and an earlier one that share a token and can match by their sizes and its place, written."""
    cells = cut_lineage(pair_cells(rows, "token", F.col("content")))
    needed = F.ceil((F.col("a.size") + F.col("b.size")) * SHARED / (SHARED + OF))
    may_match = (
        (F.col("a.cell") == F.col("b.cell")) & (F.col("a.token") == F.col("b.token")) & (place(F.col("b.first")) < place(F.col("a.first")))
        & ((F.col("a.part") != F.col("b.part")) | (F.col("a.part") == 0))  # rows of one part meet in another cell
        & (F.col("a.size") * OF >= F.col("b.size") * SHARED) & (F.col("b.size") * OF >= F.col("a.size") * SHARED)
        & (F.least(F.col("a.size") - F.col("a.place"), F.col("b.size") - F.col("b.place")) >= needed)
    )
    pairs = cells.where("open").alias("a").join(cells.alias("b"), may_match).select("a.content", F.struct("b.first", "b.content").alias("earlier"))
    written = cut_lineage(pairs.distinct())
    release(cells)
    return written


def repeated_lines(docs: DataFrame) -> DataFrame:
    """For each document the numbers of its lines that repeat an earlier line of any document, from 0.

    Takes ``doc_id`` and ``text``; returns ``doc_id``, ``repeated`` (sorted line numbers) and ``first_docs`` (the
    documents where those lines come first), only for documents that have such lines.  Lines are in the order of
    document and line number.  Blank lines never match.  Rows that repeat a document's id and text hold the same lines,
    which don't count as repeats of each other.
    """
    filled = text_lines(docs).where(F.trim("line") != "").withColumn("content", F.xxhash64("line"))
    lines = cut_lineage(filled.select("doc_id", "line_no", "content"))
    contents = cut_lineage(lines.groupBy("content").agg(F.min(F.struct("doc_id", "line_no", "content")).alias("first"), F.count("*").alias("copies")))

    # lines with very many copies are compared once, where they occur first; there are at most COMMON_LINES of them
    common = contents.where(F.col("copies") > lines.count() // COMMON_LINES + 1).select("content", "first")
    order = word_order(docs)
    here = F.struct("doc_id", "line_no", "content")
    once = filled.join(F.broadcast(common), "content", "left").where(F.col("first").isNull() | here.eqNullSafe(F.col("first")))

    def prefix(tokens: Column) -> Column:
        size = F.size(tokens)
        return F.struct(size.alias("size"), F.slice(tokens, F.lit(1), prefix_size(size)).alias("prefix"))

    # a generator makes the tokens once for both columns
    made = once.select("content", F.inline(F.transform(F.array(line_tokens(words_of(F.col("line")), order)), prefix)))
    listed = made.select("content", "size", F.posexplode("prefix").alias("place", "token"))
    of_token = Window.partitionBy("token")  # most tokens are in one content only, and go here
    shared = listed.withColumn("low", F.min("content").over(of_token)).withColumn("high", F.max("content").over(of_token)).where("low <> high")
    rows = shared.select("content", "size", "place", "token").distinct().join(contents.select("content", "first"), "content")

    def token_sets(wanted: DataFrame) -> DataFrame:
        """Tokens of contents, made again from the documents where they occur first: all of them would fill the disk."""
        at = wanted.groupBy("first.doc_id").agg(F.collect_set("first.line_no").alias("numbers")).select(F.col("doc_id").alias("_doc"), "numbers")
        texts = docs.select("doc_id", "text").join(at, F.col("doc_id").eqNullSafe(F.col("_doc"))).withColumn("line", F.split(plain(F.col("text")), "\n"))
        found = texts.select(F.explode(F.transform("numbers", lambda n: F.coalesce(F.get("line", n), F.lit("")))).alias("line"))
        return found.select(F.xxhash64("line").alias("content"), line_tokens(words_of(F.col("line")), order).alias("tokens")).dropDuplicates(["content"])

    rows = cut_lineage(rows)
    earlier = earliest_matches(rows, token_sets)
    release(rows)
    repeated = contents.join(earlier, "content", "left").where("copies > 1 or earlier is not null")
    found = lines.join(repeated, "content").where((F.struct("doc_id", "line_no") > place(F.col("first"))) | F.col("earlier").isNotNull())
    found = found.select("doc_id", "line_no", F.coalesce("earlier.first", "first")["doc_id"].alias("first_doc")).groupBy("doc_id")
    return found.agg(F.sort_array(F.collect_set("line_no")).alias("repeated"), F.sort_array(F.collect_set("first_doc")).alias("first_docs"))


def without_lines(text: Column, numbers: Column) -> Column:
    """The text without the lines of these numbers."""
    kept = F.filter(F.split(text, "\n"), lambda _, i: ~F.array_contains(numbers, i))
    return F.when(numbers.isNull(), text).otherwise(F.array_join(kept, "\n"))


def document_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its number of lines, those that repeat earlier ones, and the documents that had them first."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    count = F.coalesce(F.size(F.split("text", "\n")), F.lit(0))
    return docs.select("doc_id", count.alias("lines")).join(repeated_lines(docs), "doc_id", "left")
