"""Toxicity scores from boosted trees over dense text features."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from icuwave.llm.samples import balanced_sample
from icuwave.llm.shared import stored

# Common insults, the part of the lexicon that needs no labelled text.
INSULTS = frozenset((
    "asshole bastard bitch clown creep cretin crap damn disgusting dumb dumbass fool freak garbage "
    "hate idiot idiotic imbecile jerk kill liar loser lunatic moron moronic pathetic pig psycho "
    "retard scum scumbag shit shut slut sucks stupid trash ugly vermin whore worthless").split())
# Words that address the reader, in English, German, French and Spanish.
SECOND_PERSON = frozenset((
    "you your yours yourself u ur du dich dir dein deine deiner ihr euch euer tu te toi ton ta tes "
    "vous votre vos tú ti tus usted ustedes vosotros").split())
# Characters that stand for letters in disguised words.
DISGUISES = str.maketrans("0134578@$!", "oieastbasi")

_TRIM = ".,;:!?\"'()[]{}<>«»“”„…*#%&$-_|/"
_DISGUISED = re.compile(r"(?<!\S)[^\W\d_]+(?:[0-9@$!*._-]+[^\W\d_]+)+(?!\S)")
NEAR, SPAN = 5, 50  # words between a hit and an address; words of the densest passage

FEATURES = ["insult_share", "insult_count", "learnt_share", "learnt_count", "learnt_passage",
            "addressed_share", "address_share", "capital_words", "capital_starts", "exclamations",
            "punctuation", "disguised", "disguised_insults", "length"]


def _terms(words: list[str]) -> Iterator[str]:
    """A word and, if it is longer, its first four letters (marked by ``*``)."""
    for w in words:
        yield w
        if len(w) > 4:
            yield w[:4] + "*"


def text_features(text: str, lexicon: frozenset[str]) -> list[float]:
    """The values of ``FEATURES`` for one whole text; all zero for a text without words."""
    raw = text.split()
    n = len(raw)
    if not n:
        return [0.0] * len(FEATURES)
    words = [w.strip(_TRIM) for w in text.lower().split()]
    learnt = [i for i, w in enumerate(words) if w in lexicon or (len(w) > 4 and w[:4] + "*" in lexicon)]
    insults = [i for i, w in enumerate(words) if w in INSULTS]
    address = np.array([i for i, w in enumerate(words) if w in SECOND_PERSON])
    hits = np.array(sorted({*learnt, *insults}))
    near = 0
    if len(hits) and len(address):
        at = np.searchsorted(address, hits)
        gap = np.minimum(np.abs(hits - address[np.minimum(at, len(address) - 1)]),
                         np.abs(hits - address[np.maximum(at - 1, 0)]))
        near = int((gap <= NEAR).sum())
    densest = (np.searchsorted(hits, hits + SPAN) - np.arange(len(hits))).max() if len(hits) else 0
    capital = sum(len(w) > 2 and w.isupper() for w in raw)
    disguised = _DISGUISED.findall(text.lower())
    plain = sum(d.translate(DISGUISES) in INSULTS or re.sub(r"[\W\d_]", "", d) in INSULTS
                for d in disguised)
    letters = max(1, len(text))
    return [len(insults) / n, np.log1p(len(insults)), len(learnt) / n, np.log1p(len(learnt)),
            float(densest), near / n, len(address) / n, capital / n,
            sum(w[0].isupper() for w in raw) / n,
            (text.count("!") + text.count("?")) / n,
            sum(map(text.count, ".,;:!?*#%&$@")) / letters, len(disguised) / n, float(plain),
            np.log1p(n)]


@dataclass
class ToxicityModel:
    """A lexicon learnt from labelled texts, the trees, and their calibration."""

    lexicon: frozenset[str]
    trees: GBTClassificationModel
    calibration: IsotonicRegressionModel


def _with_features(docs: DataFrame, text: str, lexicon: frozenset[str]) -> DataFrame:
    shipped = docs.sparkSession.sparkContext.broadcast(lexicon)

    @F.arrow_udf("array<double>")
    def features(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array([text_features(x.as_py(), shipped.value) for x in batch],
                           pa.list_(pa.float64()))

    return docs.withColumn("_features", features(F.coalesce(F.col(text), F.lit(""))))


def learn_lexicon(labelled: DataFrame, text: str, label: str, min_texts: int = 3,
                  min_ratio: float = 8.0, most: int = 20_000) -> frozenset[str]:
    """Terms that occur in at least ``min_texts`` toxic texts, and there ``min_ratio`` times as
    often as in others. The sample of texts bounds their number; ``most`` keeps the strongest."""

    @F.arrow_udf("array<string>")
    def terms(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array([sorted({t for t in _terms([w.strip(_TRIM) for w in x.as_py().lower().split()])
                                    if len(t) > 2}) for x in batch], pa.list_(pa.string()))

    totals = labelled.groupBy(label).count().collect()
    toxic = sum(r["count"] for r in totals if r[0] == 1) or 1
    clean = sum(r["count"] for r in totals if r[0] != 1) or 1
    hits, others = F.sum(F.col(label)), F.sum(1 - F.col(label))
    ratio = (F.col("_hits") / toxic) / ((F.col("_others") + 0.5) / clean)
    found = (labelled.select(label, F.explode(terms(F.coalesce(F.col(text), F.lit("")))).alias("_term"))
             .groupBy("_term").agg(hits.alias("_hits"), others.alias("_others"))
             .where((F.col("_hits") >= min_texts) & (ratio >= min_ratio))
             .orderBy(F.desc(ratio), "_term").limit(most))
    return frozenset(r["_term"] for r in found.collect())


def train_toxicity(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text",
                   label: str = "toxic", per_class: int = 12_000) -> ToxicityModel | None:
    """Fits lexicon, trees and calibration on about ``per_class`` texts of each label (0 or 1).

    ``labels`` holds ``key`` and ``label``. Half of the sample yields the lexicon, three tenths the
    trees and two tenths the calibration, so no part judges texts that an earlier part has learnt
    from. None if a part lacks a label.

    The sample is drawn from the labels, so only its texts are read out of ``docs``; a sample of
    that size is broadcast.
    """
    labels = labels.where(F.col(label).isin(0, 1)).select(key, F.col(label).cast("int").alias(label))
    chosen = balanced_sample(labels, label, per_class, key)
    rows = stored(docs.select(key, text).join(F.broadcast(chosen), key).select(
        text, label, F.pmod(F.xxhash64(F.lit(5), text), F.lit(10)).alias("_part")), "labelled")
    lexicon = learn_lexicon(rows.where("_part < 5"), text, label)
    points = stored(_with_features(rows.where("_part >= 5"), text, lexicon)
                    .select(array_to_vector("_features").alias("features"),
                            F.col(label).cast("double").alias("label"), "_part"), "toxicity-features")
    counts = {(r[0], r[1]): r[2] for r in
              points.groupBy(F.col("_part") < 8, "label").count().collect()}
    if len(counts) < 4:
        return None
    # The sample has more texts of one label than documents have; the weights undo that.
    sizes = dict(labels.groupBy(F.col(label).cast("double")).count().collect())
    kept = {k: sum(n for (_, c), n in counts.items() if c == k) for k in (0.0, 1.0)}
    weight = F.when(F.col("label") == 1, sizes[1.0] / kept[1.0]).otherwise(sizes[0.0] / kept[0.0])
    points = points.withColumn("weight", weight).coalesce(4)
    trees = GBTClassifier(maxIter=16, maxDepth=3, stepSize=0.3, seed=3, weightCol="weight"
                          ).fit(points.where("_part < 8"))
    judged = trees.transform(points.where("_part >= 8")).select(
        vector_to_array("probability")[1].alias("raw"), "label", "weight")
    calibration = IsotonicRegression(featuresCol="raw", weightCol="weight").fit(judged)
    return ToxicityModel(lexicon, trees, calibration)


def with_toxicity(docs: DataFrame, model: ToxicityModel | None, text: str = "text",
                  score: str = "score") -> DataFrame:
    """Adds ``score`` (double, 0 to 1): the probability that a whole text is toxic.

    Defined results: a null text scores as an empty one; without a model every score is 0; repeated
    rows get equal scores; an existing column called ``score`` is replaced.
    """
    if model is None:
        return docs.withColumn(score, F.lit(0.0))
    others = [c for c in docs.columns if c != score]
    packed = docs.select(F.struct(*others).alias("_row"), F.col(text).alias("_text"))
    judged = model.trees.transform(
        _with_features(packed, "_text", model.lexicon).drop("_text")
        .withColumn("features", array_to_vector("_features")))
    ranked = judged.select("_row", vector_to_array("probability")[1].alias("raw"))
    scored = model.calibration.transform(ranked)
    return scored.select("_row.*", F.least(F.greatest("prediction", F.lit(0.0)), F.lit(1.0)).alias(score))
