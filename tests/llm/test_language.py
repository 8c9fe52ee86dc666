"""Language identification: held-out accuracy on small invented texts, and odd rows."""

import random

from trolley.llm.language import fit_languages
from pyspark.sql import functions as F

# Common words of each language, from which the test makes up its texts.
WORDS = {
    "en": "the and of with from this that house which there would through".split(),
    "de": "der die das und nicht ein mit von haus auch zwischen durch".split(),
    "es": "el la los que una con por casa también cuando donde pero".split(),
    "fr": "le la les des une avec pour maison aussi quand où mais".split(),
}


def texts(seed, n):
    rng = random.Random(seed)
    return [(i, " ".join(rng.choices(WORDS[lang], k=rng.randint(5, 40))), lang) for i, lang in enumerate(sorted(WORDS) * n)]


def test_held_out_accuracy(spark):
    schema = "doc_id long, text string, lang string"
    model = fit_languages(spark.createDataFrame(texts(1, 40), schema))
    found = spark.createDataFrame(texts(2, 25), schema).select("lang", model.predict(F.col("text")).alias("p")).collect()
    assert sum(r.lang == r.p.lang for r in found) >= 0.97 * len(found)
    assert all(0 <= r.p.score <= 1 for r in found)


def test_odd_rows(spark):
    schema = "doc_id long, text string, lang string"
    rows = texts(1, 10) + [(900, None, "en"), (901, "the of", None), (902, "12 34 !!", "en"), (903, "", "de")] + texts(1, 1) * 2
    model = fit_languages(spark.createDataFrame(rows, schema))
    odd = [(1, None), (2, ""), (3, "1234 ?!"), (4, "the house and the " * 200_000), (5, "x"), (5, "x")]
    found = {r.id: r.p for r in spark.createDataFrame(odd, "id long, text string").select("id", model.predict(F.col("text")).alias("p")).collect()}
    assert [found[k].lang for k in (1, 2, 3, 4)] == ["und", "und", "und", "en"]
    assert found[1].score == 0 and found[5].lang in WORDS


def test_nothing_to_learn_from(spark):
    empty = spark.createDataFrame([], "doc_id long, text string, lang string")
    rows = spark.createDataFrame([(1, "the house")], "id long, text string")
    assert rows.select(fit_languages(empty).predict(F.col("text")).alias("p")).first().p.lang == "und"
    single = fit_languages(spark.createDataFrame([(1, "the house", "en")], empty.schema), docs_per_language=5)
    assert rows.select(single.predict(F.col("text")).alias("p")).first().p.lang == "en"
