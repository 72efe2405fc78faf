"""Toxicity by compression distance.

Two zstandard dictionaries are built from labelled text: one holds the words of ordinary
text, the other also the words that mark toxic text. A window of text that compresses to
fewer bytes with the second reads more like toxic text. The shares of windows that save
at least 1, 2, ... bytes are weighed into a probability on other labelled text.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tradelens.llm.common import draw_per_label, materialize

WORD = re.compile(rb"[^\x00-\x40\x5b-\x60\x7b-\x7f]+")
WINDOW, STEP = 40, 34
SAVINGS = range(1, 8)
COMMON_WORDS, FEWEST_MARKS = 5000, 25


@dataclass(frozen=True)
class ToxicityModel:
    ordinary: bytes
    toxic: bytes
    centre: np.ndarray
    spread: np.ndarray
    weights: np.ndarray


def compressor(words: bytes) -> zstandard.ZstdCompressor:
    settings = zstandard.ZstdCompressionParameters.from_level(
        3, dict_size=len(words), source_size=WINDOW, min_match=4,
        write_content_size=0, write_checksum=0, write_dict_id=0)
    dictionary = zstandard.ZstdCompressionDict(words, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    dictionary.precompute_compress(compression_params=settings)
    return zstandard.ZstdCompressor(compression_params=settings, dict_data=dictionary)


class WindowScorer:
    """Compares how well the windows of a text compress with the two dictionaries."""

    def __init__(self, ordinary: bytes, toxic: bytes):
        self.ordinary, self.toxic = compressor(ordinary), compressor(toxic)

    def features(self, text: str) -> list[float]:
        data = text.encode("utf-8", "surrogatepass").lower()
        savings, ordinary, toxic = Counter(), self.ordinary.compress, self.toxic.compress
        for at in range(0, max(1, len(data) - WINDOW + STEP), STEP):
            window = data[at:at + WINDOW]
            savings[len(ordinary(window)) - len(toxic(window))] += 1
        windows = sum(savings.values())
        out = [math.log(windows), max(savings)]
        for least in SAVINGS:
            hits = math.log(0.2 + sum(n for saved, n in savings.items() if saved >= least))
            out += [hits, hits - math.log(windows + 5)]
        return out


def marking_words(toxic: list[str], ordinary: list[str]) -> list[tuple[bytes, bytes]]:
    """Dictionary contents from labelled texts as pairs (ordinary, toxic), the most useful words last.

    Both hold the most common words; the toxic one ends with the words found far more often
    in toxic texts, so that a match with them is all that tells the two apart. Each pair has
    twice as many of these as the one before, and the last has all.
    """
    def texts_with(texts):
        found = Counter()
        for text in texts:
            found.update(set(WORD.findall(text.encode("utf-8", "surrogatepass").lower())))
        return found

    bad, good = texts_with(toxic), texts_with(ordinary)
    common = [word for word, _ in sorted(good.items(), key=lambda x: (-x[1], x[0]))[:COMMON_WORDS]]
    odds = {word: math.log((n + 0.5) / (len(toxic) + 1)) - math.log((good[word] + 0.5) / (len(ordinary) + 1))
            for word, n in bad.items() if n >= 3}
    marks = sorted((word for word in odds if odds[word] > 3 and bad[word] * odds[word] > 15),
                   key=lambda w: (-bad[w] * odds[w], w))
    base = b" ".join(common[::-1]) + b" "
    counts = [FEWEST_MARKS]
    while counts[-1] < len(marks):
        counts.append(2 * counts[-1])
    return [(base.rjust(8), (base + b" ".join(marks[:n][::-1]) + b" ").rjust(8)) for n in counts]


def fit_logistic(rows: np.ndarray, labels: np.ndarray, ridge: float = 1.0) -> np.ndarray:
    weights = np.zeros(rows.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(rows @ weights, -30, 30)))
        slope = rows.T @ (p - labels) + ridge * weights
        curve = (rows * (p * (1 - p))[:, None]).T @ rows + ridge * np.eye(len(weights))
        weights -= np.linalg.solve(curve, slope)
    return weights


def fit_model(ordinary: bytes, toxic: bytes, texts: list[str], labels: np.ndarray) -> tuple[float, ToxicityModel]:
    """The model with these dictionaries, after its mean log loss on the texts."""
    scorer = WindowScorer(ordinary, toxic)
    features = np.array([scorer.features(text) for text in texts])
    centre, spread = features.mean(axis=0), features.std(axis=0) + 1e-9
    scaled = np.column_stack([(features - centre) / spread, np.ones(len(features))])
    weights = fit_logistic(scaled, labels)
    total = scaled @ weights
    return float(np.mean(np.logaddexp(0, total) - labels * total)), ToxicityModel(ordinary, toxic, centre, spread, weights)


def labelled_sample(docs: DataFrame, labels: DataFrame, per_label: int = 4000, text_col: str = "text",
                    label_col: str = "toxic", id_col: str = "doc_id") -> DataFrame:
    """Texts and labels to train on, where labels have a table of their own.

    At most ``per_label`` ids of each label are drawn, by their hashes, and only then are their texts
    fetched. Rows of ``docs`` without text or label are left out.
    """
    with_text = docs.filter(F.col(text_col).isNotNull()).select(id_col)
    labels = labels.filter(F.col(label_col).isin(0, 1)).select(id_col, F.col(label_col).alias("label"))
    ids = with_text.join(labels, id_col).withColumn("draw", F.xxhash64(id_col))
    chosen = materialize(draw_per_label(ids, per_label, id_col).select(id_col, F.col("label").alias(label_col)).distinct())
    return docs.select(id_col, text_col).join(F.broadcast(chosen), id_col)


def train_toxicity_model(labelled: DataFrame, per_label: int = 4000, text_col: str = "text",
                         label_col: str = "toxic", id_col: str = "doc_id") -> ToxicityModel:
    """Fit on at most ``per_label`` texts of each label (1 toxic, 0 ordinary).

    The sample is those with the smallest hashes of their ids. Two of three texts build the
    dictionaries, the third sets the thresholds and tells how many marking words serve best: rare
    words of a text that comes in many copies can mark it by accident. Rows without text or label are ignored.
    Without labelled rows every score is 0.5.
    """
    usable = (labelled.filter(F.col(label_col).isin(0, 1) & F.col(text_col).isNotNull())
              .select(F.col(label_col).alias("label"), F.col(text_col).alias("text"), F.xxhash64(id_col).alias("draw")))
    rows = draw_per_label(usable, per_label).collect()
    build = [row for row in rows if row["turn"] % 3]
    check = [row for row in rows if row["turn"] % 3 == 0] or build
    pairs = marking_words([r["text"] for r in build if r["label"] == 1], [r["text"] for r in build if r["label"] == 0])
    texts, labels = [row["text"] for row in check] or [""], np.array([row["label"] for row in check] or [0.5])
    return min((fit_model(*pair, texts, labels) for pair in pairs), key=lambda fit: fit[0])[1]


def score_toxicity(docs: DataFrame, model: ToxicityModel, threshold: float = 0.7,
                   text_col: str = "text") -> DataFrame:
    """``docs`` with ``score`` (0 to 1, higher is more toxic) and ``predicted`` (1 from ``threshold`` on).

    All windows of a whole text count. Null and empty texts get the score of one empty window.
    Repeated rows get equal scores; an empty table gives an empty result. Own columns of
    ``docs`` with these names are replaced. The model has a fixed size.
    """
    docs = docs.drop("score", "predicted")
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches):
        fit = shared.value
        scorer = WindowScorer(fit.ordinary, fit.toxic)
        for batch in batches:
            rows = np.array([scorer.features(text.as_py() or "") for text in batch[text_col]]).reshape(-1, len(fit.centre))
            total = ((rows - fit.centre) / fit.spread) @ fit.weights[:-1] + fit.weights[-1]
            scores = 1 / (1 + np.exp(-np.clip(total, -30, 30)))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(scores), pa.array((scores >= threshold).astype(np.int32))],
                [*batch.schema.names, "score", "predicted"])

    return docs.mapInArrow(run, T.StructType([
        *docs.schema.fields, T.StructField("score", T.DoubleType()), T.StructField("predicted", T.IntegerType())]))
