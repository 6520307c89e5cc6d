"""A quality classifier trained by co-training on two views of a document.

One view describes what the text says (its words, how varied and plain they are, kinds of characters), the other the page
(source, language, length). Each view has a linear classifier, first fitted to labelled documents. In every round each
marks all unlabelled documents it is sure of, and the other learns from them. Their scores are calibrated on labelled
documents that neither was trained on and combined.

Unlabelled documents never leave their tasks: a round needs only sums of products of their features, whose number is fixed.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamscore.llm.common import staged, text_of

WORD_SLOTS = 64  # Words are hashed into so many columns of the content view.
SLOTS = 8  # Sources, and languages, are hashed into so many indicator columns of the page view.
_CLASS = np.zeros(256, np.int64)
_CLASS[65:91], _CLASS[48:58], _CLASS[32] = 1, 2, 3
_CLASS[[c for c in range(33, 127) if not chr(c).isalnum() and chr(c) not in ".,'"]] = 4


def content_view(text: bytes) -> np.ndarray:
    """The words of a text by hash, how varied, repetitive and plain they are, and its kinds of characters."""
    words = text.split()
    n = len(words)
    if not n:
        return np.zeros(12 + WORD_SLOTS)
    counts = Counter(words)
    codes = np.fromiter(map(zlib.crc32, map(bytes.lower, counts)), np.int64, len(counts))
    repeats = np.fromiter(counts.values(), float, len(counts))
    hashed = np.bincount(codes % WORD_SLOTS, np.where(codes >> 31, -1, 1) * np.log1p(repeats), WORD_SLOTS)
    plain = sum(k for word, k in counts.items() if word.strip(b".,").isalpha() or not word.isascii())
    lines = [line for line in text.split(b"\n") if line]
    kinds = np.bincount(_CLASS[np.frombuffer(text, np.uint8)], minlength=5) / len(text)
    return np.concatenate((
        [np.log1p(n), np.log1p(len(counts)) / np.log1p(n), repeats.max() / n, sum(map(bytes.__eq__, words, words[1:])) / n,
         plain / n, np.log1p(len(text) / n), sum(k for word, k in counts.items() if len(word) < 4) / n,
         sum(line.endswith((b".", b"?", b"!")) for line in lines) / len(lines)],
        kinds[1:], hashed / np.sqrt(hashed @ hashed + 1e-9)))


def page_view(text: bytes, source: int, lang: int) -> np.ndarray:
    """Length in bytes and lines, and indicators of source and language."""
    view = np.zeros(2 + 2 * SLOTS)
    view[:2] = np.log1p(len(text)), np.log1p(text.count(b"\n"))
    view[[2 + source, 2 + SLOTS + lang]] = 1
    return view


def _floats(rows: list[np.ndarray]) -> pa.Array:
    values = np.array(rows, np.float32)
    return pa.ListArray.from_arrays(np.arange(len(rows) + 1, dtype=np.int32) * (values.shape[1] if rows else 0), values.ravel())


def describe(documents: DataFrame) -> DataFrame:
    """``doc_id, content, page`` for every row, the views as arrays; null and empty texts have a content view of zeros."""

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            content, page = [], []
            for text, source, lang in zip(*[batch[c] for c in ("text", "source", "lang")]):
                text = text.as_py()
                content.append(content_view(text))
                page.append(page_view(text, source.as_py(), lang.as_py()))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], _floats(content), _floats(page)], ["doc_id", "content", "page"])

    slot = lambda name: F.pmod(F.xxhash64((F.col(name) if name in documents.columns else F.lit(None)).cast("string")),
                               F.lit(SLOTS)).cast("int").alias(name)
    return (documents.select(F.col("doc_id").cast("long").alias("doc_id"), slot("source"), slot("lang"),
                             text_of().cast("binary").alias("text"))
            .mapInArrow(features, "doc_id long, content array<float>, page array<float>"))


def _views(table: pa.RecordBatch | pa.Table) -> list[np.ndarray]:
    """The two views as matrices."""
    columns = [table[c].combine_chunks() if isinstance(table, pa.Table) else table[c] for c in ("content", "page")]
    return [np.asarray(c.flatten(), float).reshape(len(c), -1) for c in columns]


class Logistic:
    """A ridge-regularised logistic classifier of a few columns, fitted by Newton's method."""

    def __init__(self, x: np.ndarray, y: np.ndarray, ridge: float = 1.0):
        self.mean, self.scale = x.mean(0), x.std(0) + 1e-9
        z = np.column_stack([np.ones(len(x)), (x - self.mean) / self.scale])
        self.weights = np.zeros(z.shape[1])
        penalty = ridge * np.diag([1e-3] + [1.0] * x.shape[1])
        for _ in range(25):
            p = 1 / (1 + np.exp(-np.clip(z @ self.weights, -30, 30)))
            step = np.linalg.solve((z * (p * (1 - p))[:, None]).T @ z + penalty, z.T @ (y - p) - penalty @ self.weights)
            self.weights += step
            if np.abs(step).max() < 1e-6:
                break

    def margin(self, x: np.ndarray) -> np.ndarray:
        return self.weights[0] + (x - self.mean) / self.scale @ self.weights[1:]


class View:
    """A least-squares classifier of one view. It learns from sums of products of features, one matrix per class."""

    def __init__(self, x: np.ndarray, good: np.ndarray, ridge: float = 10.0):
        self.mean, self.scale, self.ridge = x.mean(0), np.maximum(x.std(0), 1e-3), ridge
        z = self.scaled(x)
        self.labelled = [z[good == kind].T @ z[good == kind] for kind in (0, 1)]
        self.learn([np.zeros_like(products) for products in self.labelled])

    def scaled(self, x: np.ndarray) -> np.ndarray:
        return np.column_stack([np.ones(len(x)), np.clip((x - self.mean) / self.scale, -10, 10)])

    def learn(self, marked: list[np.ndarray]) -> None:
        """Refit to the labelled documents and the marked ones, which count as much in each class as the labelled ones."""
        bad, good = [own + more * (own[0, 0] / max(more[0, 0], 1)) for own, more in zip(self.labelled, marked)]
        penalty = self.ridge * np.diag([0.0] + [1.0] * (len(bad) - 1))
        self.weights = np.linalg.solve(bad + good + penalty, good[0] - bad[0])

    def margin(self, x: np.ndarray) -> np.ndarray:
        return self.scaled(x) @ self.weights


def sure_limits(margin: np.ndarray, good: np.ndarray, precision: float, least: int = 5) -> tuple[float, float]:
    """Margins up to which, and from which, a share of ``precision`` of labelled documents is bad, and good.

    A side on which fewer than ``least`` documents allow that has no limit, so nothing is marked there.
    """
    order = np.argsort(margin, kind="stable")

    def limit(order: np.ndarray, right: np.ndarray) -> float | None:
        enough = np.flatnonzero(np.cumsum(right[order]) >= precision * np.arange(1, len(order) + 1))
        return margin[order[enough[-1]]] if len(enough) and enough[-1] + 1 >= least else None

    low, high = limit(order, 1 - good), limit(order[::-1], good)
    return -np.inf if low is None else low, np.inf if high is None else high


def marked_products(pool: DataFrame, views: list[View], limits: list[tuple[float, float]]) -> list[list[np.ndarray]]:
    """For each view, sums of feature products of all documents in ``pool`` that the other view is sure are bad, and good."""
    widths = [len(view.weights) for view in views]

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = [[np.zeros((w, w)), np.zeros((w, w))] for w in widths]
        for batch in batches:
            x = [view.scaled(values) for view, values in zip(views, _views(batch))]
            for teacher, student in ((0, 1), (1, 0)):
                margin, (low, high) = x[teacher] @ views[teacher].weights, limits[teacher]
                for kind, sure in enumerate(((margin <= low) & (margin < high), margin >= high)):
                    sums[student][kind] += x[student][sure].T @ x[student][sure]
        flat = np.concatenate([s.ravel() for kinds in sums for s in kinds])
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(flat), dtype=np.int32)), pa.array(flat)], ["cell", "value"])

    cells = (pool.select("content", "page").mapInArrow(products, "cell int, value double")
             .groupBy("cell").agg(F.sum("value").alias("value")).toArrow())
    flat = np.zeros(2 * sum(w * w for w in widths))
    flat[cells["cell"].to_numpy()] = cells["value"].to_numpy()
    parts = np.split(flat, np.cumsum([w * w for w in widths for _ in (0, 1)])[:-1])
    return [[parts[2 * k + kind].reshape(w, w) for kind in (0, 1)] for k, w in enumerate(widths)]


def score_quality(documents: DataFrame, labels: DataFrame, most_labelled: int = 20_000, rounds: int = 3,
                  precision: float = 0.95, threshold: float = 0.5) -> DataFrame:
    """Score every document and keep those whose chance of good quality is at least ``threshold``.

    The classifiers start from up to ``most_labelled`` labelled documents, chosen by a hash of the id, and learn from all
    unlabelled ones: a view marks those beyond the margins at which ``precision`` of held-out labels agree with it.
    Returns one row per input row: ``doc_id``, ``content_score`` and ``page_score`` (calibrated log odds of each view),
    ``quality`` (combined probability) and ``kept``. Labels without id or value are ignored, repeated ones averaged.
    Without labels of both kinds every document scores by their share (1 if there are none). Null and empty texts are
    scored by their page view and a content view of zeros.
    """
    known = (labels.where("doc_id is not null and quality is not null").groupBy(F.col("doc_id").cast("long").alias("of"))
             .agg((F.avg("quality") >= 0.5).cast("double").alias("good")))
    features = staged(describe(documents).join(known, F.col("doc_id") == F.col("of"), "left").drop("of"), "quality-features")
    labelled = (features.where("good is not null").orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_labelled).toArrow())
    good = labelled["good"].to_numpy()
    if len(set(good)) < 2:
        share = F.lit(float(good.mean()) if len(good) else 1.0)
        return features.select("doc_id", F.lit(0.0).alias("content_score"), F.lit(0.0).alias("page_score"),
                               share.alias("quality"), (share >= threshold).alias("kept"))
    aside = np.arange(len(good)) % 4 == 0
    if len(set(good[aside])) < 2 or len(set(good[~aside])) < 2:
        aside = np.ones(len(good), bool)
    train = ~aside if not aside.all() else aside
    inputs = _views(labelled)
    views = [View(x[train], good[train]) for x in inputs]
    held_out = lambda: [view.margin(x[aside]) for view, x in zip(views, inputs)]
    for _ in range(rounds):
        limits = [sure_limits(margin, good[aside], precision) for margin in held_out()]
        for view, marked in zip(views, marked_products(features.where("good is null"), views, limits)):
            view.learn(marked)
    calibrated = [Logistic(margin[:, None], good[aside]) for margin in held_out()]
    both = Logistic(np.column_stack([c.margin(m[:, None]) for c, m in zip(calibrated, held_out())]), good[aside])

    def scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            odds = [c.margin(view.margin(x)[:, None]) for c, view, x in zip(calibrated, views, _views(batch))]
            quality = 1 / (1 + np.exp(-both.margin(np.column_stack(odds))))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *map(pa.array, odds), pa.array(quality)],
                                             ["doc_id", "content_score", "page_score", "quality"])

    return (features.select("doc_id", "content", "page")
            .mapInArrow(scores, "doc_id long, content_score double, page_score double, quality double")
            .withColumn("kept", F.col("quality") >= threshold))
