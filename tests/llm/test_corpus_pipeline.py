"""The stages of the corpus pipeline: what each keeps, with odd rows and column names of their own."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline
from conftest import sf_dir
from corpus_pipeline import STAGES, drop_repeated_lines, encode_texts, keep_identified, keep_one_of_near_copies, mix_sources, run

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, repeated int, copies int, found int, row int, doc int, left int"
WORDS = {"en": "the cat and dog with house river stone that was green".split(), "de": "der Hund und die Katze mit Haus Fluss Stein das war".split()}


def document(number: int, text: str | None, lang: str | None = "en") -> tuple:
    return (number, text, lang, f"s{number % 3}", len(text or ""), 1, 2, 3, 4, 5, 6)


@pytest.fixture(scope="module")
def docs(spark):
    rnd = random.Random(2)
    rows = [document(i, " ".join(rnd.choices(WORDS[lang], k=60)), lang) for i in range(40) for lang in [("en", "de")[i % 2]]]
    same = " ".join(rnd.choices([f"w{i}" for i in range(90)], k=50))
    rows += [document(100, same), document(101, same + "\nand a line of its own that no other has"), document(102, same)]
    rows += [document(200, " ".join(rnd.choices(WORDS["de"], k=60)), None), document(201, None), document(202, ""), document(203, "12 34 + 5")]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


def test_languages(spark, docs):
    kept = keep_identified(spark, docs, "")
    assert kept.columns == docs.columns
    found = {r.doc_id: r.lang for r in kept.collect()}
    assert set(found) == {r.doc_id for r in docs.collect()} - {201, 202, 203}
    assert found[200] == "de"


def test_without_labels_documents_with_letters_stay(spark, docs):
    kept = keep_identified(spark, docs.withColumn("lang", docs["lang"].substr(9, 1)).replace("", None, ["lang"]), "")
    assert {r.doc_id for r in kept.collect()} == {r.doc_id for r in docs.collect()} - {201, 202, 203}


def test_lines(spark, docs):
    kept = drop_repeated_lines(spark, docs, "")
    assert kept.columns == docs.columns
    texts = {r.doc_id: (r.text, r.n_chars) for r in kept.collect()}
    assert 102 not in texts and texts[101] == ("and a line of its own that no other has", 39)
    assert texts[100][0] == docs.where("doc_id = 100").first().text


def test_near_copies(spark, docs):
    kept = keep_one_of_near_copies(spark, docs, "")
    assert kept.columns == docs.columns
    ids = {r.doc_id for r in kept.collect()}
    assert 100 in ids and 102 not in ids and 201 in ids and 202 not in ids


def test_mix(spark, docs):
    kept = mix_sources(spark, docs, "")
    assert kept.columns == docs.columns
    rows = kept.collect()
    assert max(sum(r.doc_id == i for r in rows) for i in {r.doc_id for r in rows}) <= 3
    assert not {201, 202} & {r.doc_id for r in rows}


def test_tokens(spark, docs):
    found = {r.doc_id: r for r in encode_texts(spark, docs, "").collect()}
    assert len(found) == docs.count() and found[201].n_tokens == 0 and found[100].n_tokens == len(found[100].ids) > 50


@pytest.mark.parametrize("stage", [s for _, s in STAGES], ids=[n for n, _ in STAGES])
def test_empty_table(spark, docs, stage):
    assert stage(spark, docs.limit(0), "").collect() == []


def test_run(spark):
    rows = run(spark, sf_dir("odd"))
    assert corpus_pipeline.STAGES is STAGES and "ids" in rows.columns and rows.count() > 0


def test_unlabelled_documents_with_letters_stay(spark):
    rows = [(1, "A clean text.", None), (2, "чистый текст", None), (3, "12 + 3 = 15", None), (4, "", None), (5, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert {r.doc_id for r in keep_identified(spark, docs, "").collect()} == {1, 2}
    # a label without a letter in its text teaches nothing either
    labelled = docs.union(spark.createDataFrame([(6, "7 8 9", "en")], docs.schema))
    assert {r.doc_id for r in keep_identified(spark, labelled, "").collect()} == {1, 2}
