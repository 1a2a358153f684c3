"""Language identification with a convolutional network over bytes."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from icuwave.llm.samples import balanced_sample
from icuwave.llm.shared import with_own_names

UNDETERMINED = "und"
# Bytes per window; a text is cut into windows, the last one filled up with blanks.
WINDOW = 192
# Windows that one forward pass takes.
PASS = 256


@dataclass
class ByteConvNet:
    """Byte embedding, filters of several even widths, maximum over the window, softmax."""

    labels: list[str]
    widths: tuple[int, ...] = (2, 4)
    filters: int = 16
    size: int = 8
    weights: dict[str, np.ndarray] = field(default_factory=dict)

    def __post_init__(self):
        rng = np.random.default_rng(7)

        def normal(*shape: int, scale: float) -> np.ndarray:
            return (rng.standard_normal(shape) * scale).astype(np.float32)

        self.weights = {"bytes": normal(256, self.size, scale=0.5)}
        for w in self.widths:
            self.weights[f"filter{w}"] = normal(w * self.size, self.filters,
                                                scale=(w * self.size) ** -0.5)
            self.weights[f"bias{w}"] = np.zeros(self.filters, np.float32)
        self.weights["out"] = normal(len(self.widths) * self.filters, len(self.labels), scale=0.1)
        self.weights["prior"] = np.zeros(len(self.labels), np.float32)

    def _patches(self, windows: np.ndarray, width: int) -> np.ndarray:
        """Embeddings of every ``width`` adjacent bytes, one row per place in a window."""
        flat = self.weights["bytes"][windows]
        n, length, size = flat.shape
        step = flat.strides
        return np.lib.stride_tricks.as_strided(
            flat, (n, length - width + 1, width * size), step, writeable=False)

    def _forward(self, windows: np.ndarray):
        """Class probabilities, hidden layer, and the place of each filter's maximum."""
        peaks, places = [], []
        for w in self.widths:
            patches = self._patches(windows, w)
            found = patches @ self.weights[f"filter{w}"]
            places.append(found.argmax(1))
            peaks.append(found.max(1))
        return *self._classify(peaks), places

    def _classify(self, peaks: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        bias = np.concatenate([self.weights[f"bias{w}"] for w in self.widths])
        hidden = np.maximum(np.concatenate(peaks, 1) + bias, 0)
        logits = hidden @ self.weights["out"] + self.weights["prior"]
        odds = np.exp(logits - logits.max(1, keepdims=True))
        return odds / odds.sum(1, keepdims=True), hidden

    @cached_property
    def _pair_tables(self) -> dict[int, list[np.ndarray]]:
        """What each pair of bytes adds to the filters of a width, by the pair's place in them."""
        tables = {}
        for w in self.widths:
            parts = self.weights[f"filter{w}"].reshape(w, self.size, self.filters)
            single = [self.weights["bytes"] @ part for part in parts]
            tables[w] = [(a[:, None] + b).reshape(-1, self.filters)
                         for a, b in zip(single[0::2], single[1::2])]
        return tables

    def fit(self, windows: np.ndarray, classes: np.ndarray, steps: int = 600, batch: int = 64,
            rate: float = 0.004) -> "ByteConvNet":
        """Adam on the cross-entropy of random batches of windows."""
        rng = np.random.default_rng(11)
        mean = {k: np.zeros_like(v) for k, v in self.weights.items()}
        square = {k: np.zeros_like(v) for k, v in self.weights.items()}
        for step in range(1, steps + 1):
            pick = rng.integers(0, len(windows), batch)
            for k, g in self._gradients(windows[pick], classes[pick]).items():
                mean[k] += 0.1 * (g - mean[k])
                square[k] += 0.001 * (g * g - square[k])
                scale = rate * min(1.0, 2 * (1 - step / (steps + 1)))
                self.weights[k] -= scale * (mean[k] / (1 - 0.9 ** step)) / (
                    np.sqrt(square[k] / (1 - 0.999 ** step)) + 1e-7)
        self.__dict__.pop("_pair_tables", None)
        return self

    def _gradients(self, windows: np.ndarray, classes: np.ndarray) -> dict[str, np.ndarray]:
        odds, hidden, places = self._forward(windows)
        n, lines = len(windows), np.arange(len(windows))
        error = odds.copy()
        error[lines, classes] -= 1
        error /= n
        grads = {"out": hidden.T @ error, "prior": error.sum(0),
                 "bytes": np.zeros_like(self.weights["bytes"])}
        back = (error @ self.weights["out"].T) * (hidden > 0)
        for i, w in enumerate(self.widths):
            part = back[:, i * self.filters:(i + 1) * self.filters]
            at = places[i]  # window, filter -> place of the maximum
            seen = windows[lines[:, None, None], at[:, :, None] + np.arange(w)]  # n, filters, w
            patches = self.weights["bytes"][seen].reshape(n, self.filters, -1)
            grads[f"filter{w}"] = np.einsum("nfd,nf->df", patches, part)
            grads[f"bias{w}"] = part.sum(0)
            to_bytes = np.einsum("df,nf->nfd", self.weights[f"filter{w}"], part)
            np.add.at(grads["bytes"], seen.ravel(), to_bytes.reshape(-1, self.size))
        return grads

    def predict(self, windows: np.ndarray) -> np.ndarray:
        """Class probabilities of each window; filters are summed up from tables of byte pairs."""
        odds = []
        for at in range(0, len(windows), PASS):
            some = windows[at:at + PASS].astype(np.int64)
            pairs = some[:, :-1] * 256 + some[:, 1:]
            peaks = []
            for w, tables in self._pair_tables.items():
                last = WINDOW - w + 1
                found = tables[0].take(pairs[:, :last], 0)
                for k, table in enumerate(tables[1:], 1):
                    found += table.take(pairs[:, 2 * k:2 * k + last], 0)
                peaks.append(found.max(1))
            odds.append(self._classify(peaks)[0])
        return np.concatenate(odds)

    def predict_texts(self, texts: list[bytes]) -> np.ndarray:
        """Class probabilities of whole texts: the windows' mean, weighted by their letters."""
        windows = [text_windows(t) for t in texts]
        flat = np.concatenate(windows)
        letters = _LETTER[flat].sum(1) + 1e-3
        ends = np.cumsum([len(w) for w in windows])
        first = np.concatenate([[0], ends[:-1]])
        summed = np.add.reduceat(self.predict(flat) * letters[:, None], first)
        return summed / np.add.reduceat(letters, first)[:, None]


_LETTER = np.zeros(256, np.float32)
_LETTER[[*range(65, 91), *range(97, 123), *range(128, 256)]] = 1


def text_windows(text: bytes) -> np.ndarray:
    """Rows of ``WINDOW`` bytes that cover the whole text; one blank row for an empty text."""
    rows = max(1, -(-len(text) // WINDOW))
    return np.frombuffer(text.ljust(rows * WINDOW), np.uint8).reshape(rows, WINDOW)


def train_language_model(docs: DataFrame, text: str = "text", lang: str = "lang",
                         per_language: int = 1500) -> ByteConvNet | None:
    """Fits the network on ``docs`` with a language; None if there are none.

    The fit uses one passage of ``2 * WINDOW`` characters, at a place that a hash picks, of about
    ``per_language`` texts of each language. That bound is the only limit on what it learns from.
    """
    spread = F.greatest(F.length(text) - 2 * WINDOW, F.lit(0)) + 1
    passages = (balanced_sample(docs.where(F.col(text).rlike(r"\p{L}")), lang, per_language, text)
                .select(F.col(lang).alias("_lang"), F.substring(
                    F.col(text), (F.pmod(F.xxhash64(text), spread) + 1).cast("int"),
                    F.lit(2 * WINDOW)).alias("_passage"))
                .orderBy("_lang", "_passage").collect())
    labels = sorted({r["_lang"] for r in passages})
    if not labels:
        return None
    windows = [text_windows(r["_passage"].encode("utf-8", "replace")) for r in passages]
    classes = np.repeat([labels.index(r["_lang"]) for r in passages], [len(w) for w in windows])
    flat = np.concatenate(windows)
    useful = _LETTER[flat].mean(1) > 0.3
    useful = useful if useful.any() else ~useful
    return ByteConvNet(labels).fit(flat[useful], classes[useful])


@with_own_names
def with_language(docs: DataFrame, model: ByteConvNet | None, text: str = "text",
                  lang: str = "lang_pred", score: str = "lang_score") -> DataFrame:
    """Adds the predicted language of each whole text and its probability (double).

    Defined results: ``und`` with score 0 if the text is null or has no letter, or without a model;
    repeated rows get equal predictions; existing columns of these names are replaced.
    """
    if model is None:
        return docs.withColumn(lang, F.lit(UNDETERMINED)).withColumn(score, F.lit(0.0))
    shipped = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("struct<lang:string,score:double>")
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        net = shipped.value
        for batch in batches:
            odds = [np.empty((0, len(net.labels)))]
            odds += [net.predict_texts(texts) for texts in byte_steps(batch)]
            odds = np.concatenate(odds)
            names = pa.array([net.labels[i] for i in odds.argmax(1)], pa.string())
            yield pa.StructArray.from_arrays([names, pa.array(odds.max(1), pa.float64())],
                                             ["lang", "score"])

    known: Column = F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False))
    return (docs.withColumn("_language", predict(F.coalesce(F.col(text), F.lit(""))))
            .withColumn(lang, F.when(known, F.col("_language.lang")).otherwise(UNDETERMINED))
            .withColumn(score, F.when(known, F.col("_language.score")).otherwise(0.0))
            .drop("_language"))


def byte_steps(batch: pa.Array, limit: int = 1_000_000) -> Iterator[list[bytes]]:
    """The texts of a batch in lists of about ``limit`` bytes."""
    texts, size = [], 0
    for value in batch.cast(pa.binary()):
        texts.append(value.as_py())
        size += len(texts[-1])
        if size >= limit:
            yield texts
            texts, size = [], 0
    if texts:
        yield texts
