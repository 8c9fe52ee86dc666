"""Turn the documents table into encoded training data, stage by stage.

Every stage takes the documents that its predecessor kept; each result is written as Parquet and read again, so a
stage can be rerun alone and a lost executor never replays an earlier stage.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trolley.llm.language import fit_languages
from trolley.llm.lines import repeated_lines, without_lines
from trolley.llm.mixing import mix_documents
from trolley.llm.simhash import near_duplicates
from trolley.llm.tokens import Vocabulary, encode_documents
from trolley.session import ensure_checkpoint_dir


def boxed(docs: DataFrame) -> DataFrame:
    """All columns in one, ``row``, so that no name of theirs can clash."""
    return docs.select(F.struct(*docs.columns).alias("row"))


def keep_identified(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Language identification: documents in which no language can be recognised go; a missing ``lang`` is filled in.

    With no labelled text to learn from, only documents without letters go, and ``lang`` stays as it is.
    """
    model = fit_languages(docs)
    if not model.families:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    # a generator has each text predicted once, for the filter and for the column
    found = boxed(docs).select("row", F.inline(F.array(model.predict(F.col("row.text"))))).where("lang <> 'und'")
    return found.select(F.col("row").withField("lang", F.coalesce("row.lang", "lang")).alias("row")).select("row.*")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Line deduplication: lines that repeat an earlier one go, and so do documents left with blank lines only."""
    found = repeated_lines(docs).select(F.col("doc_id").alias("doc"), "repeated")
    both = boxed(docs).join(found, F.col("row.doc_id") == F.col("doc"), "left").withColumn("left", without_lines(F.col("row.text"), F.col("repeated")))
    row = F.col("row").withField("text", F.col("left")).withField("n_chars", F.length("left").cast("long"))
    return both.where("repeated is null or left rlike '[^ \\t-\\r]'").select(row.alias("row")).select("row.*")


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """SimHash: of each group of near-duplicates, the document with the smallest id stays.

    Documents without words are one such group.
    """
    first = near_duplicates(docs).where("doc_id = component_id").select("doc_id").distinct()
    return docs.join(first, "doc_id", "left_semi")


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Mixing to target weights: each document stays as often as the mix takes it, up to three times.

    Documents without words add nothing to the mix and go.
    """
    taken = mix_documents(docs).groupBy("doc_id").agg(F.max("copies").alias("copies")).where("copies > 0")
    both = boxed(docs).join(taken, F.col("row.doc_id") == F.col("doc_id"))
    return both.select("row", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))).select("row.*")


def encode_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Byte-pair encoding: the token ids of each document, with the tokenizer file in the folder ``TOKENIZER_DIR``."""
    vocabulary = Vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return encode_documents(docs, vocabulary).select("doc_id", "lang", "source", F.size("ids").alias("n_tokens"), "ids")


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("language identification", keep_identified),
    ("line deduplication", drop_repeated_lines),
    ("near duplicates", keep_one_of_near_copies),
    ("mixing", mix_sources),
    ("encoding", encode_texts),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` and return what the last one made."""
    folder = f"{ensure_checkpoint_dir(spark)}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
