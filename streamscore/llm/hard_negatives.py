"""Hard-negative mining with Fagin's threshold algorithm.

For every anchor vector, its nearest rows of the same label are positives. The negatives of a positive are the highest
scoring rows of other labels inside a window below the positive's score. Scores are integer inner products.

Rows and anchors are dealt to blocks and every block of anchors meets every block of rows. A block of rows keeps one list
per dimension, sorted by that component. An anchor reads the lists from the end that its own component favours, scores
the rows it meets, and stops once no unread row can reach the scores it holds: the threshold, made of the components last
read, lies strictly below the k-th score of each window. The best of all blocks are the best of all rows.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from streamscore.llm.common import paired_blocks, staged

ROWS_PER_BLOCK = 1 << 14
ANCHORS_PER_BLOCK = 1 << 14
# Number types in which sums below a bound are exact, fastest first.
_EXACT = ((np.float32, 1 << 24), (np.float64, 1 << 53), (object, float("inf")))
_LARGEST = (1 << 63) - 1


class SortedLists:
    """Candidate rows with a list for each dimension, sorted by that component. Rows come in the order that breaks ties."""

    def __init__(self, vectors: np.ndarray):
        self.vectors, self.order = vectors, np.argsort(vectors, axis=0).astype(np.int32)

    def best(self, anchor: np.ndarray, windows: list[tuple[float, float]], k: int,
             allowed: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
        """Numbers and scores of the ``k`` highest scoring allowed rows in each window (lowest and highest score)."""
        rows = len(self.vectors)
        read = np.flatnonzero(anchor) if anchor.any() else np.arange(1)  # A zero anchor scores all rows alike.
        rising = anchor[read] > 0
        seen, scores, depth = np.zeros(rows, bool), np.zeros(rows, self.vectors.dtype), 0
        while depth < rows:
            start, depth = depth, min(rows, max(2 * depth, rows // 32, k))
            met = np.zeros(rows, bool)
            met[self.order[rows - depth:rows - start, read[rising]]] = True
            met[self.order[start:depth, read[~rising]]] = True
            new = np.flatnonzero(met & ~seen)
            seen[new], scores[new] = True, self.vectors[new] @ anchor
            last = np.where(rising, self.order[rows - depth, read], self.order[depth - 1, read])
            threshold = (self.vectors[last, read] * anchor[read]).sum()
            if all(threshold < low or self._holds(scores[seen & allowed], low, high, k, threshold) for low, high in windows):
                break
        return [self._highest(scores, np.flatnonzero(seen & allowed & (scores >= low) & (scores <= high)), k)
                for low, high in windows]

    @staticmethod
    def _holds(scores: np.ndarray, low: float, high: float, k: int, threshold: float) -> bool:
        """Whether ``k`` scores of the window lie above the threshold."""
        return np.count_nonzero((scores > threshold) & (scores >= low) & (scores <= high)) >= k

    @staticmethod
    def _highest(scores: np.ndarray, rows: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        found = rows[np.argsort(-scores[rows], kind="stable")[:k]]
        return found, scores[found]


def _matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    """Vectors as rows of whole numbers; short ones are filled with zeros."""
    lists = column.combine_chunks()
    lengths = np.diff(lists.offsets.to_numpy())
    matrix = np.zeros((len(lengths), width), np.int64)
    matrix[np.arange(width) < lengths[:, None]] = lists.flatten().to_numpy()
    return matrix


def _exact(anchors: pa.Table, rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Both sets of vectors in a number type that holds every inner product between them exactly."""
    width = max(1, *(int(np.diff(t["vector"].combine_chunks().offsets.to_numpy()).max()) for t in (anchors, rows)))
    both = [_matrix(t["vector"], width) for t in (anchors, rows)]
    bound = width * math.prod(max(abs(int(m.min())), abs(int(m.max()))) for m in both)
    kind = next(kind for kind, limit in _EXACT if bound < limit)
    return both[0].astype(kind), both[1].astype(kind)


def _found(columns: dict[str, list], found: list[tuple], rows: pa.Table) -> pa.Table:
    """A result row for each found candidate: values that lead to it, then its row, id and score."""
    numbers = np.concatenate([n for *_, n, _ in found]) if found else np.zeros(0, np.int64)
    sizes = [len(n) for *_, n, _ in found]
    scores = [max(-_LARGEST, min(_LARGEST, int(score))) for *_, own in found for score in own]
    return pa.table({**{name: pa.array(np.repeat(np.array(values, np.int64), sizes)) for name, values in columns.items()},
                     "found_row": rows["row"].take(pa.array(numbers)), "found_id": rows["vec_id"].take(pa.array(numbers)),
                     "score": pa.array(scores, pa.int64())})


def _ranked(found: DataFrame, keys: list[str], k: int) -> DataFrame:
    order = W.partitionBy(*keys).orderBy(F.desc("score"), "found_id", "found_row")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def nearest_positives(anchors: DataFrame, rows: DataFrame, blocks: tuple[int, int], k: int) -> DataFrame:
    """The ``k`` highest scoring other rows of each anchor's label: ``row, found_row, found_id, score, rank``."""

    def search(near: pa.Table, candidates: pa.Table) -> pa.Table:
        found = []
        if near.num_rows and candidates.num_rows:
            candidates = candidates.sort_by([("vec_id", "ascending"), ("row", "ascending")])
            vectors, others = _exact(near, candidates)
            own, labels = near["label"].to_numpy(), candidates["label"].to_numpy()
            ids, all_rows = near["row"].to_numpy(), candidates["row"].to_numpy()
            for label in np.intersect1d(own, labels):
                members = np.flatnonzero(labels == label)
                lists = SortedLists(others[members])
                for a in np.flatnonzero(own == label):
                    numbers, scores = lists.best(vectors[a], [(-np.inf, np.inf)], k, all_rows[members] != ids[a])[0]
                    found.append((ids[a], members[numbers], scores))
        return _found({"row": [row for row, *_ in found]}, found, candidates)

    pairs = paired_blocks(anchors, rows, *blocks).applyInArrow(
        search, "row long, found_row long, found_id long, score long")
    return _ranked(pairs, ["row"], k)


def window_negatives(anchors: DataFrame, rows: DataFrame, blocks: tuple[int, int], k: int,
                     low: int, high: int) -> DataFrame:
    """The ``k`` highest scoring rows of other labels between ``low`` and ``high`` percent of each positive's score.

    ``anchors`` carry ``positives``, an array of (rank, score). Returns ``row, positive, found_row, found_id, score, rank``.
    """

    def search(near: pa.Table, candidates: pa.Table) -> pa.Table:
        found = []
        if near.num_rows and candidates.num_rows:
            candidates = candidates.sort_by([("vec_id", "ascending"), ("row", "ascending")])
            vectors, others = _exact(near, candidates)
            lists, labels = SortedLists(others), candidates["label"].to_numpy()
            for a, (row, label, positives) in enumerate(zip(*(near[c].to_pylist() for c in ("row", "label", "positives")))):
                windows = [(-(-low * p["score"] // 100), high * p["score"] // 100) for p in positives]
                for p, best in zip(positives, lists.best(vectors[a], windows, k, labels != label)):
                    found.append((row, p["rank"], *best))
        return _found({"row": [f[0] for f in found], "positive": [f[1] for f in found]}, found, candidates)

    pairs = paired_blocks(anchors, rows, *blocks).applyInArrow(
        search, "row long, positive long, found_row long, found_id long, score long")
    return _ranked(pairs, ["row", "positive"], k)


def mine_hard_negatives(vectors: DataFrame, is_anchor, positives: int = 5, negatives: int = 10, low: int = 30,
                        high: int = 90, scale: int = 256) -> DataFrame:
    """For each anchor and each of its nearest positives, the hardest negatives that are not too close.

    ``vectors`` has ``vec_id``, ``embedding`` and ``label``; ``is_anchor`` is a condition on them. Components become
    ``floor(scale * x)``. A negative's score lies between ``low`` and ``high`` percent of the positive's. Returns ``anchor_id,
    positive_id, rank, negative_id, positive_score, negative_score``; equal scores rank by id.

    Rows without id or label, without a vector, or with a null or non-finite component take no part. Missing components of
    shorter vectors count as zero. Rows that repeat an id count each. Other columns are ignored. Without anchors,
    positives or negatives there are no rows.
    """
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    rows = staged(vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("embedding").isNotNull() & finite)
                  .select(F.monotonically_increasing_id().alias("row"), F.col("vec_id").cast("long").alias("vec_id"),
                          F.col("label").cast("long").alias("label"),
                          F.transform("embedding", lambda x: F.floor(x.cast("double") * scale)).alias("vector"),
                          is_anchor.alias("anchor")), "vectors")
    anchors, rows = rows.where("anchor").drop("anchor"), rows.drop("anchor")
    blocks = anchors.count() // ANCHORS_PER_BLOCK + 1, rows.count() // ROWS_PER_BLOCK + 1
    near = staged(nearest_positives(anchors.select("row", "label", "vector"), rows, blocks, positives), "positives")
    windows = near.groupBy("row").agg(F.array_sort(F.collect_list(F.struct("rank", "score"))).alias("positives"))
    far = window_negatives(anchors.select("row", "label", "vector").join(windows, "row"), rows, blocks, negatives, low, high)
    pairs = near.select("row", F.col("rank").alias("positive"), F.col("found_id").alias("positive_id"),
                        F.col("score").alias("positive_score"))
    return (far.join(pairs, ["row", "positive"]).join(anchors.select("row", F.col("vec_id").alias("anchor_id")), "row")
            .select("anchor_id", "positive_id", "rank", F.col("found_id").alias("negative_id"), "positive_score",
                    F.col("score").alias("negative_score")))
