"""A quality classifier made of two compression dictionaries.

One zstandard dictionary is built from good labelled texts and one from bad ones. A text
like the good ones compresses better with the first. The difference of the two compressed
sizes, divided by their sum, is turned into a probability by logistic regression on
labelled texts that neither dictionary has seen.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellar.llm.support import slices


@dataclass
class CompressionClassifier:
    """The fitted model. Texts are compressed in blocks, since the longer a text, the more
    a compressor learns from it and the less the dictionary matters."""

    good: bytes
    bad: bytes
    slope: float = 0.0
    intercept: float = 0.0
    block: int = 512

    def __post_init__(self) -> None:
        self._start()

    def _start(self) -> None:
        self._sizes = [
            zstandard.ZstdCompressor(
                dict_data=zstandard.ZstdCompressionDict(d),
                level=3, write_content_size=False, write_dict_id=False,
            ).compress
            for d in (self.good, self.bad)
        ]

    def __getstate__(self) -> dict:
        return {k: v for k, v in vars(self).items() if k != "_sizes"}

    def __setstate__(self, state: dict) -> None:
        vars(self).update(state)
        self._start()

    def difference(self, text: str) -> float:
        """From -1 to 1, above 0 for texts nearer to the good ones; 0 for an empty text."""
        data = text.encode("utf-8", "replace")
        blocks = [data[i : i + self.block] for i in range(0, len(data), self.block)]
        good, bad = (sum(len(compress(b)) for b in blocks) for compress in self._sizes)
        return (bad - good) / (bad + good) if blocks else 0.0

    def score(self, text: str) -> float:
        return float(1 / (1 + np.exp(-(self.intercept + self.slope * self.difference(text)))))


def fit_classifier(
    docs: DataFrame,
    labels: DataFrame,
    texts_per_class: int = 3000,
    longest: int = 20_000,
    dictionary_size: int = 1 << 15,
) -> CompressionClassifier:
    """Fit on ``docs`` (``doc_id, text``) by ``labels`` (``doc_id, label``: 1 good, 0 bad).

    Each class gives ``texts_per_class`` labelled ids, chosen by a hash, and of their texts
    those of up to ``longest`` characters, which bounds what comes to the driver. Half of them,
    in turn, build the dictionaries and half calibrate, each class weighing as much as it has of
    all labelled ids. Without any text of one class all scores are 0.5.
    """
    labels = labels.where(F.col("label").isin(0, 1)).select("doc_id", "label").distinct()
    chosen = [
        labels.where(F.col("label") == label)
        .orderBy(F.xxhash64("doc_id"))
        .limit(texts_per_class)
        for label in (1, 0)
    ]
    usable = docs.select("doc_id", "text").where(F.length("text").between(1, longest))
    # At most twice `texts_per_class` short rows, so every task can have them all.
    rows = usable.join(F.broadcast(chosen[0].union(chosen[1])), "doc_id").toArrow().to_pylist()
    rows.sort(key=lambda r: (hashlib.md5(str(r["doc_id"]).encode()).digest(), r["text"]))
    by_class = [[r["text"].encode("utf-8", "replace") for r in rows if r["label"] == label] for label in (1, 0)]
    if not all(by_class):
        return CompressionClassifier(b"", b"")
    model = CompressionClassifier(*(_dictionary(texts[::2], dictionary_size) for texts in by_class))
    held = [(model.difference(t.decode()), y) for y, texts in zip((1, 0), by_class) for t in texts[1::2]]
    if held:
        share = labels.agg(F.avg("label")).first()[0]
        model.slope, model.intercept = _logistic(*np.array(held, float).T, share)
    return model


def _dictionary(texts: list[bytes], size: int, block: int = CompressionClassifier.block) -> bytes:
    """A zstandard dictionary of the texts' blocks; the texts themselves if they are too few."""
    blocks = [text[i : i + block] for text in texts for i in range(0, len(text), block)]
    try:
        return zstandard.train_dictionary(size, blocks).as_bytes()
    except zstandard.ZstdError:
        return b"\n".join(blocks)[:size]


def _logistic(x: np.ndarray, y: np.ndarray, share: float, steps: int = 50) -> tuple[float, float]:
    """Slope and intercept of a logistic regression, by Newton's method with a weak prior;
    ``share`` is what class 1 weighs of the whole."""
    weight = np.where(y == 1, share / max(y.mean(), 1e-9), (1 - share) / max(1 - y.mean(), 1e-9))
    features, beta = np.column_stack([x * 100, np.ones_like(x)]), np.zeros(2)
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(features @ beta, -30, 30)))
        slope = features.T @ (weight * (y - p)) - 0.01 * beta
        bend = (features * (weight * p * (1 - p))[:, None]).T @ features + 0.01 * np.eye(2)
        beta += (step := np.linalg.solve(bend, slope))
        if abs(step).max() < 1e-8:
            break
    return float(beta[0] * 100), float(beta[1])


def score_quality(
    docs: DataFrame, model: CompressionClassifier, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """``doc_id, score`` for every whole text; null texts score as empty ones."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            scores = [shared.value.score(text or "") for text in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(scores, pa.float64())], ["doc_id", "score"]
            )

    kind = docs.schema[id_column].dataType.simpleString()
    return docs.select(id_column, text_column).mapInArrow(score, f"doc_id {kind}, score double")
