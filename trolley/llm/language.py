"""Language identification in two steps: the family of a text's language, then the language within it.

Telling German from Spanish is easy, telling Spanish from Portuguese is not.  So one set of classifiers decides
between families, and within a family each pair of languages has a linear support vector machine of its own, whose
weights need not care about other languages.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.ml.classification import LinearSVC
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trolley.session import cut_lineage

# ISO 639-1 codes by family; a language that is not listed is a family of its own.
FAMILIES = {
    "Germanic": ["af", "da", "de", "en", "fy", "is", "lb", "nb", "nl", "nn", "no", "sv"],
    "Romance": ["ca", "es", "fr", "gl", "it", "oc", "pt", "ro"],
    "Slavic": ["be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"],
    "Uralic": ["et", "fi", "hu"],
}
FEATURE_BITS = 11
FEATURES = 1 << FEATURE_BITS
SLICE_CHARS = 1 << 20


def letter_profile(text: str) -> np.ndarray:
    """Hashed counts of the runs of two and three characters in a whole text, damped and scaled to length 1."""
    counts = np.zeros(FEATURES)
    text = f" {text.lower()} "
    for start in range(0, len(text), SLICE_CHARS):
        chars = np.frombuffer(text[start : start + SLICE_CHARS + 2].encode("utf-32-le", "replace"), np.uint32)
        chars = np.where(chars < 65, np.uint32(32), chars)  # digits, spaces and most punctuation
        two = chars[:-1] * np.uint32(0x9E3779B1) + chars[1:]
        three = two[:-1] * np.uint32(0x85EBCA6B) + chars[2:]
        for grams in (two, three):
            counts += np.bincount((grams * np.uint32(0xC2B2AE35)) >> np.uint32(32 - FEATURE_BITS), minlength=FEATURES)
    counts = np.sqrt(counts)
    return counts / np.linalg.norm(counts)


def has_letter(text: str | None) -> bool:
    return text is not None and any(map(str.isalpha, text))


def _examples(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Profiles of each text and of a short piece from its middle, as short documents have to be told apart too."""
    for batch in batches:
        batch = batch[batch.text.map(has_letter)]
        if batch.empty:
            continue
        pieces = batch.assign(text=[" ".join(t[len(t) // 2 :].split()[:6]) or t for t in batch.text])
        both = pd.concat([batch, pieces])
        yield pd.DataFrame({"lang": both.lang, "profile": [letter_profile(t).tolist() for t in both.text]})


def _versus(examples: DataFrame, label: str, names: list[str]) -> dict[tuple[str, str], tuple[np.ndarray, float]]:
    """A linear support vector machine for each pair of ``names``: weights and intercept, positive for the first."""
    machines = {}
    for a, b in combinations(names, 2):
        rows = examples.where(F.col(label).isin(a, b)).select((F.col(label) == a).cast("double").alias("label"), "features")
        fitted = LinearSVC(maxIter=15, regParam=1e-4, standardization=False).fit(rows)
        machines[a, b] = fitted.coefficients.toArray(), float(fitted.intercept)
    return machines


def _choose(profiles: np.ndarray, names: list[str], machines: dict) -> tuple[np.ndarray, np.ndarray]:
    """For each profile the index of the name that wins against the others, and its mean certainty, 0 to 1."""
    wins = np.zeros((len(profiles), len(names)))
    for (a, b), (weights, intercept) in machines.items():
        sure = 1 / (1 + np.exp(-2 * np.clip(profiles @ weights + intercept, -50, 50)))
        wins[:, names.index(a)] += sure
        wins[:, names.index(b)] += 1 - sure
    wins = wins / (len(names) - 1) if len(names) > 1 else wins + 1
    best = wins.argmax(axis=1)
    return best, wins[np.arange(len(wins)), best]


class LanguageModel:
    """Classifiers for families, and for the languages within each; ``predict`` takes a column of texts."""

    def __init__(self, families: dict[str, list[str]], between: dict, within: dict[str, dict]):
        self.families, self.between, self.within = families, between, within

    def predict_texts(self, texts: pd.Series) -> pd.DataFrame:
        out = pd.DataFrame({"lang": "und", "score": 0.0}, index=texts.index)
        readable = texts.index[texts.map(has_letter)] if self.families and len(texts) else []
        for start in range(0, len(readable), 1000):
            rows = readable[start : start + 1000]
            profiles = np.stack([letter_profile(t) for t in texts[rows]])
            family, sure = _choose(profiles, list(self.families), self.between)
            for k, (name, languages) in enumerate(self.families.items()):
                own = family == k
                if own.any():
                    best, share = _choose(profiles[own], languages, self.within[name])
                    out.loc[rows[own], "lang"] = np.array(languages, dtype=object)[best]
                    out.loc[rows[own], "score"] = sure[own] * share
        return out

    def predict(self, text: Column) -> Column:
        """A struct of ``lang`` and ``score`` (0 to 1); ``und`` and 0 for a text that is null or has no letter."""
        predict_texts = self.predict_texts

        @F.pandas_udf("lang string, score double")
        def language(texts: pd.Series) -> pd.DataFrame:
            return predict_texts(texts)

        return language(text)


def fit_languages(rows: DataFrame, docs_per_language: int = 250, families: dict[str, list[str]] = FAMILIES) -> LanguageModel:
    """Learn from ``doc_id``, ``text`` and ``lang`` of labelled rows.

    The machines are fitted on a sample of about ``docs_per_language`` whole texts of each language (all, if it has
    fewer), chosen by a hash of ``doc_id``, so reruns agree.  Rows without text or language teach nothing; with no
    labelled row, every prediction is ``und``.
    """
    rows = rows.where("text is not null and lang is not null").select("doc_id", "text", "lang")
    sizes = rows.groupBy("lang").count().collect()  # one row for each language
    if not sizes:
        return LanguageModel({}, {}, {})
    draw = F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(1 << 30)) / F.lit(float(1 << 30))
    share = F.create_map(*[F.lit(x) for r in sizes for x in (r["lang"], min(1.0, docs_per_language / r["count"]))])
    sample = rows.where(draw < share[F.col("lang")]).mapInPandas(_examples, "lang string, profile array<double>")
    family_of = {code: name for name, codes in families.items() for code in codes}
    sample = cut_lineage(sample)
    found = sorted(r["lang"] for r in sample.select("lang").distinct().collect())
    named = sorted({family_of.get(x, x) for x in found})
    members = {name: [x for x in found if family_of.get(x, x) == name] for name in named}
    family = F.create_map(*[F.lit(y) for x in found for y in (x, family_of.get(x, x))])[F.col("lang")] if found else F.lit("")
    examples = sample.select("lang", family.alias("family"), array_to_vector("profile").alias("features"))
    within = {name: _versus(examples, "lang", codes) for name, codes in members.items()}
    return LanguageModel(members, _versus(examples, "family", named), within)


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from the labels of two thirds of them.

    Documents are held out by a checksum of their id; neither their text nor their label is learned from.
    Returns ``doc_id``, ``held_out``, ``lang_pred`` and ``score``.
    """
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text", "lang")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    model = fit_languages(docs.where(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), model.predict(F.col("text")).alias("_found"))
    return found.select("doc_id", "held_out", F.col("_found.lang").alias("lang_pred"), F.col("_found.score").alias("score"))
