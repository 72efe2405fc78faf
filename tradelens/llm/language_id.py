"""Language identification by the nearest of several centroids per language.

Texts become TF-IDF vectors of hashed byte n-grams with unit length. Each language is
described by a few cluster centres, since one language can hold several kinds of text. A
text takes the language of the centre with the smallest cosine distance, and is rejected
when even that distance is large.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tradelens.llm.common import draw_per_label

SIZE = 1 << 13
PART = 1 << 16
LETTER = regex.compile(r"\p{L}")
FOLD = np.arange(256, dtype=np.uint32)
FOLD[65:91] += 32
FOLD[:65] = 32
FOLD[91:97] = 32


@dataclass(frozen=True)
class LanguageModel:
    """``weights`` is the inverse document frequency of each n-gram slot, ``centres`` has unit rows."""

    weights: np.ndarray
    centres: np.ndarray
    languages: tuple[str, ...]
    reject_below: float


def gram_counts(text: str) -> np.ndarray:
    """Counts of the text's 1- to 3-byte runs, hashed into SIZE slots; case, digits and signs are ignored."""
    data, counts = text.encode("utf-8", "surrogatepass"), np.zeros(SIZE)
    for start in range(0, max(len(data), 1), PART):  # parts overlap by two bytes, so memory stays small
        one = FOLD[np.frombuffer(data[max(0, start - 2):start + PART], dtype=np.uint8)]
        two = one[:-1] * np.uint32(256) + one[1:]
        three = two[:-1] * np.uint32(256) + one[2:]
        skip = min(start, 2)
        for grams in (one[skip:], two[max(0, skip - 1):], three):
            slots = (grams * np.uint32(2654435761)) >> np.uint32(32 - 13)
            counts += np.bincount(slots, minlength=SIZE)
    return counts


def unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=-1, keepdims=True), 1e-12)


def cluster_centres(vectors: np.ndarray, clusters: int, rounds: int = 12) -> np.ndarray:
    """Spherical k-means from evenly spread starting rows."""
    centres = vectors[np.linspace(0, len(vectors) - 1, min(clusters, len(vectors))).astype(int)]
    for _ in range(rounds):
        nearest = (vectors @ centres.T).argmax(axis=1)
        centres = unit(np.array([vectors[nearest == i].sum(axis=0) if (nearest == i).any() else c
                                 for i, c in enumerate(centres)]))
    return centres


def train_language_model(labelled: DataFrame, per_language: int = 600, clusters: int = 4,
                         text_col: str = "text", lang_col: str = "lang", id_col: str = "doc_id") -> LanguageModel:
    """Fit centres on at most ``per_language`` labelled texts of each language.

    The sample is those with the smallest hashes of their ids. Rows without text, letters or
    label are ignored; if none is left, the model knows no language and rejects every text. The rejection bound
    is half of the similarity that 99.9 percent of the sample reach.
    """
    usable = (labelled.filter(F.col(lang_col).isNotNull() & F.col(text_col).rlike(r"\p{L}"))
              .select(F.col(lang_col).alias("label"), F.col(text_col).alias("text"), F.xxhash64(id_col).alias("draw")))
    rows = draw_per_label(usable, per_language).select("label", "text").collect()
    if not rows:
        return LanguageModel(np.ones(SIZE), np.zeros((0, SIZE)), (), 0.0)
    vectors = np.empty((len(rows), SIZE), dtype=np.float32)  # filled and scaled in place: the driver holds it once
    for place, row in enumerate(rows):
        vectors[place] = gram_counts(row["text"])
    weights = np.log((1 + len(rows)) / (1 + np.count_nonzero(vectors, axis=0))) + 1
    for vector in vectors:
        vector[:] = unit(np.log1p(vector) * weights)
    names = np.array([row["label"] for row in rows])
    centres, languages = [], []
    for lang in sorted(set(names)):
        found = cluster_centres(vectors[names == lang], clusters)
        centres.append(found)
        languages += [lang] * len(found)
    centres = np.concatenate(centres)
    nearest = (vectors @ centres.T).max(axis=1)
    return LanguageModel(weights, centres, tuple(languages), float(np.quantile(nearest, 0.001)) / 2)


def identify_languages(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred``, ``score`` (cosine similarity, 0 to 1) and ``rejected``.

    Every whole text takes the language of its nearest centre, ties the first in
    alphabetical order. ``rejected`` marks texts farther from all centres than the model's
    bound. A text that is null, empty or without a letter is ``und`` with score 0 and rejected.
    Repeated rows get equal results; an empty table gives an empty one. Own columns of ``docs``
    with these names are replaced. The model has a fixed size.
    """
    docs = docs.drop("lang_pred", "score", "rejected")
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches):
        fit = shared.value
        for batch in batches:
            names, scores = [], []
            for value in batch[text_col]:
                text = value.as_py() or ""
                if not fit.languages or not LETTER.search(text):
                    names.append("und")
                    scores.append(0.0)
                    continue
                near = fit.centres @ unit(np.log1p(gram_counts(text)) * fit.weights)
                best = int(near.argmax())
                names.append(fit.languages[best])
                scores.append(float(min(1.0, max(0.0, near[best]))))
            rejected = [name == "und" or score < fit.reject_below for name, score in zip(names, scores)]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(names, pa.string()), pa.array(scores, pa.float64()), pa.array(rejected, pa.bool_())],
                [*batch.schema.names, "lang_pred", "score", "rejected"])

    return docs.mapInArrow(run, T.StructType([
        *docs.schema.fields, T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType()),
        T.StructField("rejected", T.BooleanType())]))
