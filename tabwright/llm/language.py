"""Language identification with a sparse multinomial logistic regression.

Texts become TF-IDF vectors of hashed character n-grams.  The regression is
trained with follow-the-regularised-leader and an elastic-net penalty, which
leaves most weights at exactly zero, and a temperature fitted on texts that the
training did not see turns its scores into honest probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabwright._shipping import ship_by_value
from tabwright.io import read_table

CELLS = 1 << 15
#: Characters hashed at a time, so that a text of any length takes bounded memory.
SLICE = 1 << 20
UNDETERMINED = "und"


def ngram_counts(text: str) -> np.ndarray:
    """Counts of the hashed character n-grams (1 to 3) of a whole text."""
    counts = np.zeros(CELLS, dtype=np.int64)
    for start in range(0, len(text), SLICE):
        part = text[max(0, start - 2):start + SLICE].lower()
        c = np.frombuffer(part.encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
        c = c * np.uint32(0x9E3779B1)
        pair = (c[:-1] ^ (c[1:] >> np.uint32(7))) * np.uint32(0x85EBCA6B)
        triple = (pair[:-1] ^ (c[2:] >> np.uint32(11))) * np.uint32(0xC2B2AE35)
        old = min(start, 2)  # characters that the last slice had already
        for h in (c[old:], pair[max(0, old - 1):], triple):
            if len(h):
                counts += np.bincount(h >> np.uint32(17), minlength=CELLS)
    return counts


@dataclass
class LanguageModel:
    """A trained model: its size is fixed by the number of languages, not by the corpus."""

    languages: list[str]
    idf: np.ndarray
    weights: np.ndarray  # CELLS + 1 rows (the last is the bias), one column a language
    temperature: float = 1.0
    #: Below this, a score is much nearer to chance than to that of any held-out text.
    least_score: float = 0.0

    def features(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Cells and unit-length TF-IDF values of a text, the bias last."""
        counts = ngram_counts(text)
        cells = np.flatnonzero(counts)
        values = np.log1p(counts[cells]) * self.idf[cells]
        norm = np.sqrt(values @ values) or 1.0
        return np.append(cells, CELLS), np.append(values / norm, 1.0)

    def probabilities(self, text: str) -> np.ndarray:
        cells, values = self.features(text)
        return softmax(values @ self.weights[cells] / self.temperature)


def softmax(z: np.ndarray) -> np.ndarray:
    e = np.exp(z - z.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def inverse_document_frequency(texts: DataFrame, text_col: str = "text") -> np.ndarray:
    """Smoothed IDF of every n-gram cell over all texts, summed up within each task first."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found, n = np.zeros(CELLS + 1, dtype=np.int64), 0
        for batch in batches:
            for text in batch["text"]:
                found[:CELLS] += ngram_counts(text) > 0
                n += 1
        found[CELLS] = n
        cells = np.flatnonzero(found)
        yield pd.DataFrame({"cell": cells, "n": found[cells]})

    rows = (texts.select(F.col(text_col).alias("text")).where("text is not null")
            .mapInPandas(count, "cell int, n long").groupBy("cell").agg(F.sum("n").alias("n")).toPandas())
    df = np.zeros(CELLS + 1)
    df[rows["cell"]] = rows["n"]
    return np.log((1 + df[CELLS]) / (1 + df[:CELLS])) + 1


def train_language_model(labelled: DataFrame, text_col: str = "text", label_col: str = "lang",
                         most_rows: int = 4000, epochs: int = 3, alpha: float = 0.5, beta: float = 1.0,
                         l1: float = 0.02, l2: float = 0.01) -> LanguageModel | None:
    """Fit a model on texts with known languages; None if there are none.

    The IDF covers every labelled text.  The regression is fitted on at most
    ``most_rows`` of them, chosen by a hash of the text in equal numbers for
    each language as far as there are so many; a fifth of these only set the
    temperature and the least score.  Rows with a null text or label teach nothing.
    """
    rows = labelled.select(F.col(text_col).alias("text"), F.col(label_col).alias("label")).where(
        "text is not null and label is not null and text rlike '\\\\p{L}'")
    languages = sorted(r["label"] for r in rows.select("label").distinct().collect())
    if not languages:
        return None
    model = LanguageModel(languages, inverse_document_frequency(rows),
                          np.zeros((CELLS + 1, len(languages))))
    cells, values, labels = _sample_features(rows, model, max(1, most_rows // len(languages)))
    held = np.arange(len(labels)) % 5 == 4
    model.weights = _follow_regularised_leader(
        [(c, v, y) for c, v, y, h in zip(cells, values, labels, held) if not h],
        len(languages), epochs, alpha, beta, l1, l2)
    scores = [v @ model.weights[c] for c, v, h in zip(cells, values, held) if h]
    if scores:
        model.temperature = _calibrate(np.array(scores), np.array(labels)[held])
        chance, lowest = 1 / len(languages), softmax(np.array(scores) / model.temperature).max(axis=1).min()
        model.least_score = float(chance + (lowest - chance) / 4)
    return model


def _sample_features(rows: DataFrame, model: LanguageModel, each: int) -> tuple[list, list, list]:
    """Feature vectors of up to ``each`` texts a language, in an order that mixes languages."""

    def vectors(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            pairs = [model.features(t) for t in batch["text"]]
            yield pd.DataFrame({"o": batch["o"], "label": batch["label"],
                                "cells": [c.astype(np.int32).tobytes() for c, _ in pairs],
                                "vals": [v.astype(np.float32).tobytes() for _, v in pairs]})

    ordered = rows.withColumn("o", F.xxhash64("text"))
    first = None
    for language in model.languages:
        part = ordered.where(F.col("label") == language).select("o", "label").orderBy("o").limit(each)
        first = part if first is None else first.union(part)
    last = first.groupBy("label").agg(F.max("o").alias("last")).collect()
    chosen = F.lit(False)
    for r in last:
        chosen = chosen | ((F.col("label") == r["label"]) & (F.col("o") <= r["last"]))
    got = (ordered.where(chosen).dropDuplicates(["o", "label"])
           .mapInPandas(vectors, "o long, label string, cells binary, vals binary").toPandas().sort_values(["o", "label"]))
    index = {name: i for i, name in enumerate(model.languages)}
    return ([np.frombuffer(c, np.int32) for c in got["cells"]],
            [np.frombuffer(v, np.float32).astype(np.float64) for v in got["vals"]],
            [index[x] for x in got["label"]])


def _follow_regularised_leader(examples: list, n_classes: int, epochs: int, alpha: float, beta: float,
                               l1: float, l2: float) -> np.ndarray:
    """Per-coordinate FTRL-proximal for the multinomial log loss (McMahan et al., 2013)."""
    z, n = np.zeros((CELLS + 1, n_classes)), np.zeros((CELLS + 1, n_classes))

    def weights(z: np.ndarray, n: np.ndarray) -> np.ndarray:
        shrunk = np.sign(z) * np.maximum(np.abs(z) - l1, 0)
        return -shrunk / ((beta + np.sqrt(n)) / alpha + l2)

    for _ in range(epochs):
        for cells, values, label in examples:
            w = weights(z[cells], n[cells])
            error = softmax(values @ w)
            error[label] -= 1
            g = values[:, None] * error
            step = (np.sqrt(n[cells] + g * g) - np.sqrt(n[cells])) / alpha
            z[cells] += g - step * w
            n[cells] += g * g
    return weights(z, n)


def _calibrate(scores: np.ndarray, labels: np.ndarray) -> float:
    """The temperature with the smallest log loss on held-out scores."""
    def loss(t: float) -> float:
        return -np.log(softmax(scores / t)[np.arange(len(labels)), labels] + 1e-12).mean()
    return float(min(np.geomspace(0.05, 20, 121), key=loss))


def identify_language(documents: DataFrame, model: LanguageModel | None, text_col: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score`` to every row, whatever its text's length.

    The label is "und" with score 0 where the text is null or has no letter,
    and everywhere if there is no model.  Columns of these names are replaced.
    """
    def predict(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in texts:
            out = []
            for text in batch:
                if model is None or text is None or not any(map(str.isalpha, text)):
                    out.append((UNDETERMINED, 0.0))
                    continue
                p = model.probabilities(text)
                out.append((model.languages[int(p.argmax())], float(p.max())))
            yield pd.DataFrame(out, columns=["lang_pred", "score"])

    guess = F.pandas_udf(predict, "lang_pred string, score double")
    found = documents.drop("lang_pred", "score").withColumn("_guess", guess(F.col(text_col)))
    return found.select("*", "_guess.lang_pred", "_guess.score").drop("_guess")


def fold(id_col: str) -> Column:
    """Which third of the rows an id falls in; the rows of fold 1 are held out of training."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % 3


def document_language_query(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of every document; one third of the rows is held out of training."""
    docs = read_table(spark, root, "documents").select("doc_id", "text", "lang")
    model = train_language_model(docs.where(~F.coalesce(fold("doc_id") == 1, F.lit(False))))
    guessed = identify_language(docs.select("doc_id", "text"), model)
    return guessed.select("doc_id", F.coalesce(fold("doc_id") == 1, F.lit(False)).alias("held_out"),
                          "lang_pred", "score")


ship_by_value(__name__)
