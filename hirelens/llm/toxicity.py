"""Toxicity by a chain of linear classifiers.

Categories are predicted one after another; each linear model also sees the
probabilities of the categories before it. While training, those are
out-of-fold predictions, so later models learn from them as they are on new
texts. Features are word beginnings that mark toxic texts in a labelled sample:
whole words and stems both count, which covers inflected and compound words.

Where labels tell only toxic from clean, the chain grades them: ``abusive`` texts
hold marked words, ``severe`` ones many, and ``toxic`` is the given label.

Only the labelled sample is bounded; every text is scored whole. Null and empty
texts are clean. Without toxic labels every text is clean. Labels that are null
or name no document are ignored, and a document labelled more than once counts
each time. An empty table gives an empty result.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelens.llm.shared import read_table, written
from hirelens.shipping import ship_package

CATEGORIES = ("abusive", "severe", "toxic")
SEVERE_WORDS = 5
MAX_LABELLED = 8_000
MAX_FEATURES = 1500
MIN_TEXTS = 3  # toxic texts a feature must occur in
STEM_LENGTHS = (4, 5, 6, 7)
FOLDS = 3
STEPS = 150
PENALTY = 1e-3
THRESHOLD = 0.5

_LETTERS = re.compile(r"[^\W\d_]+")


def stems(text: str | None) -> Counter:
    """How many words of ``text`` begin with each stem; a whole word ends with a space."""
    found: Counter = Counter()
    for word, n in Counter(_LETTERS.findall((text or "").lower())).items():
        found[word + " "] += n
        for k in STEM_LENGTHS:
            if len(word) >= k:
                found[word[:k]] += n
    return found


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _fit(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Weights of a logistic regression with an L2 penalty, bias last, by accelerated gradient steps."""
    x = np.hstack([x, np.ones((len(x), 1), dtype=np.float32)])
    weights = step = np.zeros(x.shape[1], dtype=np.float32)
    v = np.ones(x.shape[1], dtype=np.float32)
    for _ in range(10):  # the largest curvature bounds the step size
        v = x.T @ (x @ v)
        size = np.linalg.norm(v)
        v /= size
    rate = 4 * len(x) / size
    for k in range(STEPS):
        ahead = weights + k / (k + 3) * (weights - step)
        step = weights
        slope = x.T @ (_sigmoid(x @ ahead) - y) / len(x) + PENALTY * np.append(ahead[:-1], 0)
        weights = ahead - rate * slope.astype(np.float32)
    return weights


def _apply(weights: np.ndarray, x: np.ndarray) -> np.ndarray:
    return _sigmoid(x @ weights[:-1] + weights[-1])


@dataclass
class Chain:
    """Linear models in the order of ``categories``; each has a weight per feature and per earlier category."""

    categories: tuple[str, ...]
    features: dict[str, int] = field(default_factory=dict)
    models: list[np.ndarray] = field(default_factory=list)

    def vector(self, text: str | None) -> np.ndarray:
        x = np.zeros(len(self.features), dtype=np.float32)
        for word, n in Counter(_LETTERS.findall((text or "").lower())).items():
            for stem in (word + " ", *(word[:k] for k in STEM_LENGTHS if len(word) >= k)):
                if (at := self.features.get(stem)) is not None:
                    x[at] += n
        return np.log1p(x)

    def fit(self, x: np.ndarray, labels: np.ndarray) -> None:
        """``labels`` has a 0/1 column per category."""
        fold = np.arange(len(x)) % FOLDS
        for k in range(len(self.categories)):
            y = labels[:, k].astype(np.float32)
            self.models.append(_fit(x, y))
            held_out = np.zeros((len(x), 1), dtype=np.float32)
            for f in range(FOLDS):
                held_out[fold == f, 0] = _apply(_fit(x[fold != f], y[fold != f]), x[fold == f])
            x = np.hstack([x, held_out])

    def predict(self, text: str | None) -> list[float]:
        if not self.models:
            return [0.0] * len(self.categories)
        x = self.vector(text)
        if not x.any():
            return self.blank
        return self._chain(x)

    def _chain(self, x: np.ndarray) -> list[float]:
        out: list[float] = []
        for weights in self.models:
            out.append(float(_apply(weights, np.append(x, np.float32(out)))))
        return out

    @property
    def blank(self) -> list[float]:
        """The prediction for a text without any feature."""
        if "_blank" not in self.__dict__:
            self.__dict__["_blank"] = self._chain(np.zeros(len(self.features), dtype=np.float32))
        return self.__dict__["_blank"]


def _labelled_sample(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(text, toxic) of at most MAX_LABELLED labelled documents, drawn by a hash of their ids."""
    ids = labels.where("toxic is not null and doc_id is not null").select(F.col("doc_id").alias("id"), F.col("toxic").cast("int").alias("toxic"))
    ids = written(ids.orderBy(F.xxhash64("id"), "toxic").limit(MAX_LABELLED), "toxicity_labels")
    return docs.join(ids, docs["doc_id"] == ids["id"]).select("text", "toxic", F.xxhash64("id").alias("draw"))


def train(docs: DataFrame, labels: DataFrame) -> Chain:
    """Fit the chain on the documents that ``labels`` (doc_id, toxic) cover."""
    ship_package(docs.sparkSession)

    def find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            found = [list(stems(t).items()) for t in rows["text"].to_pylist()]
            counts = pa.array(found, pa.map_(pa.string(), pa.int64()))
            yield pa.RecordBatch.from_arrays([rows["draw"], rows["toxic"], counts], names=["draw", "toxic", "stems"])

    sample = written(_labelled_sample(docs, labels).mapInArrow(find, "draw long, toxic int, stems map<string,long>"), "toxicity_sample")
    n_toxic, n = sample.agg(F.coalesce(F.sum("toxic"), F.lit(0)), F.count(F.lit(1))).first()
    chain = Chain(CATEGORIES)
    if not 0 < n_toxic < n:
        return chain
    in_toxic, in_clean = F.sum("toxic"), F.sum(1 - F.col("toxic"))
    odds = F.log((in_toxic + 0.5) / (in_clean + 0.5) * F.lit((n - n_toxic) / n_toxic))
    per_stem = sample.select("toxic", F.explode(F.map_keys("stems")).alias("stem")).groupBy("stem")
    best = (
        per_stem.agg(in_toxic.alias("hits"), odds.alias("odds"))
        .where((F.col("hits") >= MIN_TEXTS) & (F.col("odds") > 1))
        .withColumn("worth", F.col("odds") * F.sqrt("hits"))
        .orderBy(F.desc("worth"), "stem")
        .limit(MAX_FEATURES)
    )
    chain.features = {r.stem: k for k, r in enumerate(best.collect())}
    if not chain.features:
        return chain
    marked = F.map_filter("stems", lambda k, _: k.isin(list(chain.features)))
    rows = sample.select("draw", "toxic", marked.alias("stems")).orderBy("draw", "toxic").collect()
    x = np.zeros((len(rows), len(chain.features)), dtype=np.float32)
    for k, row in enumerate(rows):
        for stem, count in row.stems.items():
            x[k, chain.features[stem]] = count
    toxic = np.array([r.toxic for r in rows])
    words = x.max(axis=1)
    labels_ = np.stack([toxic * (words > 0), toxic * (words >= SEVERE_WORDS), toxic], axis=1)
    chain.fit(np.log1p(x), labels_)
    return chain


def score(docs: DataFrame, chain: Chain, threshold: float = THRESHOLD) -> DataFrame:
    """doc_id, a probability per category, and whether the last one reaches ``threshold``."""
    ship_package(docs.sparkSession)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            p = np.array([chain.predict(t.as_py()) for t in rows["text"]]).reshape(-1, len(chain.categories))
            columns = [rows["doc_id"], *(pa.array(c) for c in p.T), pa.array(p[:, -1] >= threshold)]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", *(f"p_{c}" for c in chain.categories), "rejected"])

    schema = "doc_id long, " + ", ".join(f"p_{c} double" for c in chain.categories) + ", rejected boolean"
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, schema)


def drop_toxic(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """The rows of ``docs`` that the chain does not reject, with all their columns."""
    chain = train(docs, labels)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            yield rows.filter(pa.array([chain.predict(t.as_py())[-1] < threshold for t in rows["text"]], pa.bool_()))

    return docs.mapInArrow(run, docs.schema)


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Every document's toxicity probabilities, by a chain trained on the labelled documents."""
    docs = read_table(spark, root, "documents")
    return score(docs, train(docs, read_table(spark, root, "labels")))
