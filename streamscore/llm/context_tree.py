"""Language-model scores from a context tree over bytes, learned from the whole corpus.

Each byte is coded as eight binary decisions. A decision is predicted from the bytes before it: at every depth from no
context to ``DEPTH`` bytes a Krichevsky-Trofimov estimate is formed, and context-tree weighting mixes the
depths by how well each would have coded the training text. The tree is frozen before scoring, so the probability of a byte
depends only on the ``DEPTH`` bytes before it.

Documents are read in blocks. A block sends each distinct byte sequence and word it holds once, with its training
count; counts are summed over blocks, the tree is solved in parts by the two most recent context bytes, and
every block gets back the values of its own sequences.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamscore.llm.common import staged

DEPTH = 5
END = 255  # A byte that UTF-8 never uses ends a document and fills the context before it.
BLOCK_BYTES = 64 << 20
_COUNTED = 1 << 20  # Positions counted at once.
_MERGED = 1 << 21  # Distinct sequences held before their counts are summed up.
_PLACED = 1 << 16  # Positions looked up at once: a sequence of 48 bits and a position are sorted as one number.
_SEQUENCES_PER_PART = 1 << 20
_WORD = np.uint64(1 << 63)  # Set in the keys of words; the end of a document is this key alone.
_UNIT = 1e-6  # Log probabilities travel as whole numbers of this unit.
_LOG2, _LN10 = np.log(2.0), np.log(10.0)
_POWERS = np.multiply.accumulate(np.full(1 << 12, 0x9E3779B97F4A7C15, np.uint64))
_LETTERS = np.random.default_rng(7).integers(1, 1 << 63, 256, np.uint64)


def _log_gamma(z: np.ndarray) -> np.ndarray:
    """Stirling's series after shifting the argument up by eight."""
    product = np.ones_like(z)
    for k in range(8):
        product = product * (z + k)
    y = z + 8
    return (y - 0.5) * np.log(y) - y + 0.5 * np.log(2 * np.pi) + 1 / (12 * y) - 1 / (360 * y ** 3) - np.log(product)


def _log_kt(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Log probability that the estimator gives a sequence of so many zeros and ones."""
    return _log_gamma(zeros + 0.5) + _log_gamma(ones + 0.5) - _log_gamma(zeros + ones + 1) - np.log(np.pi)


def _estimate(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    return (ones + 0.5) / (zeros + ones + 1)


class Subtree:
    """The tree below the contexts of two bytes that ``keys`` cover.

    A key holds the context, most recent byte first, and the next byte last. Keys are sorted and distinct.
    """

    def __init__(self, keys: np.ndarray, counts: np.ndarray):
        self.levels = {}
        rows, up = (keys.astype(np.uint64), counts.astype(float)), None
        for depth in range(DEPTH, 1, -1):
            self.levels[depth] = self._nodes(*rows)
            if depth > 2:
                shorter = (rows[0] >> np.uint64(16) << np.uint64(8)) | (rows[0] & np.uint64(255))
                key, up = np.unique(shorter, return_inverse=True)
                self.levels[depth].append(up)
                rows = key, np.bincount(up, rows[1], len(key))
        self.top_keys = rows[0]
        below = None
        for depth in range(DEPTH, 1, -1):
            for bit, node in enumerate(self.levels[depth][:8]):
                own = _log_kt(node["zeros"], node["ones"])
                if below is None:
                    node["log"], node["stop"] = own, np.ones_like(own)
                else:
                    node["log"] = np.logaddexp(own, below[bit]) - _LOG2
                    node["stop"] = np.exp(own - _LOG2 - node["log"])
            if depth > 2:
                up, parents = self.levels[depth][8], self.levels[depth - 1]
                below = []
                for bit, node in enumerate(self.levels[depth][:8]):
                    node["parent"] = parents[bit]["of_row"][up[node["first"]]]
                    below.append(np.bincount(node["parent"], node["log"], len(parents[bit]["first"])))

    @staticmethod
    def _nodes(keys: np.ndarray, counts: np.ndarray) -> list:
        """For each of the eight decisions, the groups of rows that share context and earlier decisions."""
        nodes = []
        for bit in range(8):
            group = keys >> np.uint64(8 - bit)
            first = _first(group)
            one = (keys >> np.uint64(7 - bit) & np.uint64(1)).astype(bool)
            ones = np.add.reduceat(np.where(one, counts, 0.0), first)
            nodes.append({"first": first, "one": one, "ones": ones, "zeros": np.add.reduceat(counts, first) - ones,
                          "of_row": np.repeat(np.arange(len(first)), np.diff(np.append(first, len(keys))))})
        return nodes

    def top(self) -> Iterator[tuple[np.ndarray, ...]]:
        """Most recent byte, decision number, counts and log probability of the two-byte contexts."""
        for bit, node in enumerate(self.levels[2][:8]):
            key = self.top_keys[node["first"]]
            yield key >> np.uint64(16), _decision(key, bit), node["zeros"], node["ones"], node["log"]

    def log10(self, mixed: np.ndarray, left: np.ndarray) -> np.ndarray:
        """Log10 probability of each key, given the mixture of the shallower depths and the weight it leaves."""
        total = 0.0
        for bit in range(8):
            for depth in range(2, DEPTH + 1):
                node = self.levels[depth][bit]
                if depth == 2:
                    key = self.top_keys[node["first"]]
                    at = (key >> np.uint64(16)).astype(int), _decision(key, bit).astype(int)
                    above, rest = mixed[at], left[at]
                else:
                    above, rest = above[node["parent"]], rest[node["parent"]]
                above = above + rest * node["stop"] * _estimate(node["zeros"], node["ones"])
                rest = rest * (1 - node["stop"])
            chance = above[node["of_row"]]
            total = total + np.log(np.where(node["one"], chance, 1 - chance))
        return total / _LN10


def _decision(keys: np.ndarray, bit: int) -> np.ndarray:
    """Number of a decision among the 255 of a byte: a one, then the bits decided before."""
    return np.uint64(1 << bit) | (keys & np.uint64(255)) >> np.uint64(8 - bit)


def solve_top(rows: dict[str, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Mixture over contexts of zero and one byte, and the weight left for deeper ones, by last byte and decision."""
    zeros, ones, below = np.zeros((3, 256, 256))
    at = rows["byte"], rows["decision"]
    zeros[at], ones[at], below[at] = rows["zeros"], rows["ones"], rows["log"]
    own = _log_kt(zeros, ones)
    log = np.logaddexp(own, below) - _LOG2
    stop = np.exp(own - _LOG2 - log)
    root = _log_kt(zeros.sum(0), ones.sum(0))
    stop_root = np.exp(root - np.logaddexp(root, log.sum(0)))
    mixed = stop_root * _estimate(zeros.sum(0), ones.sum(0)) + (1 - stop_root) * stop * _estimate(zeros, ones)
    return mixed, (1 - stop_root) * (1 - stop)


class Block:
    """Lower-cased texts laid end to end, with the byte sequences and words in them."""

    def __init__(self, texts: list[bytes]):
        gap = bytes([END]) * DEPTH
        self.ends = np.cumsum([len(text) + DEPTH for text in texts]) - DEPTH  # where each text's end is coded
        self.bytes = np.frombuffer(gap.join([b"", *texts, b""]).lower(), np.uint8)
        self.starts = np.concatenate(([0], self.ends[:-1] + DEPTH))

    def sequences(self, start: int, size: int) -> np.ndarray:
        """Context and byte of up to ``size`` positions from ``start``, as keys of the tree."""
        size = min(size, len(self.bytes) - DEPTH - start)
        keys = np.zeros(size, np.uint64)
        for back in [*range(1, DEPTH + 1), 0]:
            keys = keys << np.uint64(8) | self.bytes[start + DEPTH - back:][:size]
        return keys

    def counted(self, training: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Distinct sequences and how often training texts hold them."""
        length, found = len(self.bytes) - DEPTH, []
        learned = np.repeat(training, np.diff(np.append(self.starts, length)))
        for start in range(0, length, _COUNTED):
            marked = self.sequences(start, _COUNTED)
            marked <<= np.uint64(1)
            marked |= learned[start:start + _COUNTED]
            marked = marked[self.coded(start, _COUNTED)]
            marked.sort()
            first = _first(marked >> np.uint64(1))
            found.append((marked[first] >> np.uint64(1), np.add.reduceat(marked & np.uint64(1), first, dtype=np.uint32)))
            if sum(len(keys) for keys, _ in found) > _MERGED:
                found = [_summed(*zip(*found))]
        return _summed(*zip(*found))

    def summed(self, known: np.ndarray, values: np.ndarray) -> np.ndarray:
        """For each text, the sum of the values of its sequences and its end."""
        totals = np.zeros(len(self.starts))
        for start in range(0, len(self.bytes) - DEPTH, _PLACED):
            placed = self.sequences(start, _PLACED) << np.uint64(16)
            placed |= np.arange(len(placed), dtype=np.uint64)
            placed.sort()
            sequences = placed >> np.uint64(16)
            first = _first(sequences)
            found = np.minimum(np.searchsorted(known, sequences[first]), len(known) - 1)
            here = np.empty(len(placed))
            here[(placed & np.uint64(0xFFFF)).astype(np.int64)] = np.repeat(
                values[found], np.diff(np.append(first, len(placed))))
            here[~self.coded(start, _PLACED)] = 0
            text, stop = np.searchsorted(self.starts, (start, start + len(here) - 1), "right") - 1
            cuts = np.maximum(self.starts[text:stop + 1] - start, 0)
            totals[text:stop + 1] += np.add.reduceat(here, cuts)
        return totals

    def coded(self, start: int, size: int) -> np.ndarray:
        """For up to ``size`` positions from ``start``: whether one holds a byte of a text or its end, not filling."""
        held = self.bytes[start + DEPTH:][:size] != END
        first, last = np.searchsorted(self.ends, (start, start + len(held)))
        held[self.ends[first:last] - start] = True
        return held

    def words(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Key and text number of every word and every end, for a few texts at a time."""
        cuts = np.unique(np.searchsorted(self.starts, np.arange(0, len(self.bytes), _COUNTED)))
        for first, last in zip(cuts, [*cuts[1:], len(self.starts)]):
            if first < last:
                yield self._words_of(int(first), int(last))

    def _words_of(self, first: int, last: int) -> tuple[np.ndarray, np.ndarray]:
        origin = self.starts[first]
        data, ends = self.bytes[DEPTH + origin:DEPTH + self.ends[last - 1] + 1], self.ends[first:last] - origin
        gap = (data == 32) | ((data >= 9) & (data <= 13)) | (data == END)
        edge = np.flatnonzero(np.diff(np.concatenate(([True], gap, [True])).view(np.int8)))
        begin, stop = edge[::2], edge[1::2]
        hashes = np.zeros(len(begin), np.uint64)
        for k in range(0, len(begin), 1 << 18):
            b, e = begin[k:k + (1 << 18)], stop[k:k + (1 << 18)]
            place = np.arange(b[0], e[-1]) - np.repeat(b, np.diff(np.append(b, e[-1])))
            value = _LETTERS[data[b[0]:e[-1]]] * _POWERS[place % len(_POWERS)] + (place // len(_POWERS)).astype(np.uint64)
            value[gap[b[0]:e[-1]]] = 0
            hashes[k:k + (1 << 18)] = np.add.reduceat(value ^ value >> np.uint64(29), b - b[0])
        texts = np.arange(first, last)
        return (np.concatenate((hashes >> np.uint64(1) | np.uint64(1), np.zeros(len(texts), np.uint64))) | _WORD,
                np.concatenate((np.searchsorted(ends, begin) + first, texts)))

    def counted_words(self, training: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Distinct word keys and how often training texts hold them."""
        return _summed(*zip(*(count_words(keys, training[of]) for keys, of in self.words())))


def _first(ordered: np.ndarray) -> np.ndarray:
    """Where runs of equal values begin."""
    return np.flatnonzero(np.concatenate(([True], ordered[1:] != ordered[:-1])))


def _summed(keys: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    merged = np.concatenate(keys)
    order = np.argsort(merged)
    merged = merged[order]
    first = _first(merged)
    return merged[first], np.add.reduceat(np.concatenate(counts)[order], first, dtype=np.int64)


def count_words(keys: np.ndarray, training: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct word keys and how often training texts hold them."""
    distinct = np.unique(keys)
    learned, times = np.unique(keys[training], return_counts=True)
    counts = np.zeros(len(distinct), np.int64)
    counts[np.searchsorted(distinct, learned)] = times
    return distinct, counts


def _block_rows(number: int, ids: list, texts: list[bytes], training: np.ndarray) -> Iterator[pa.RecordBatch]:
    """A row with the block's documents, then a row for each distinct sequence and word with its training count.

    Empties ``texts`` once they are copied.
    """
    yield _rows(number, np.zeros(1), np.zeros(1), [_packed(ids, texts, training)])
    block = Block(texts)
    texts.clear()
    for count in (block.counted, block.counted_words):
        keys, counts = count(training)
        for k in range(0, len(keys), 1 << 17):
            yield _rows(number, keys[k:k + (1 << 17)].view(np.int64), counts[k:k + (1 << 17)], None)


def _packed(ids: list, texts: list[bytes], training: np.ndarray) -> bytes:
    held = pa.record_batch({"doc_id": pa.array(ids, pa.int64()), "text": pa.array(texts, pa.binary()),
                            "training": pa.array(training)})
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, held.schema, options=pa.ipc.IpcWriteOptions(compression=pa.Codec("zstd", 6))) as writer:
        writer.write_batch(held)
    return sink.getvalue().to_pybytes()


def release_memory() -> None:
    """Give freed memory back to the system, since Spark keeps Python workers for later tasks."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # Only some C libraries keep freed memory and have this.
    if trim:
        trim(0)


def _rows(number: int, keys: np.ndarray, counts: np.ndarray, held: list | None) -> pa.RecordBatch:
    return pa.record_batch({
        "block": pa.array(np.full(len(keys), number, np.int64)), "key": pa.array(keys.astype(np.int64)),
        "n": pa.array(counts.astype(np.int64)),
        "held": pa.nulls(len(keys), pa.binary()) if held is None else pa.array(held, pa.binary())})


def read_blocks(documents: DataFrame) -> DataFrame:
    """Cut ``documents(doc_id, text, training)`` into blocks and write their documents, sequences and words."""

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, ids, texts, training, size = TaskContext.get().partitionId() << 32, [], [], [], 0
        for batch in batches:
            for row in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist(), batch["training"].to_pylist()):
                for column, value in zip((ids, texts, training), row):
                    column.append(value)
                size += len(row[1])
                if size >= BLOCK_BYTES:
                    yield from _block_rows(number, ids, texts, np.array(training))
                    number, ids, texts, training, size = number + 1, [], [], [], 0
                    release_memory()
        if ids:
            yield from _block_rows(number, ids, texts, np.array(training))
            release_memory()

    return staged(documents.mapInArrow(blocks, "block long, key long, n long, held binary"), "text-blocks")


def sequence_scores(counts: DataFrame) -> DataFrame:
    """Log10 probability of the last byte of every sequence in ``counts(key, n)``, in units: ``key, value``."""
    parts = counts.count() // _SEQUENCES_PER_PART + 1
    dealt = counts.withColumn("part", F.pmod(F.hash(F.shiftright("key", 32)), F.lit(parts)))

    def tree(rows: pa.Table) -> tuple[np.ndarray, Subtree]:
        keys, n = rows["key"].to_numpy(), rows["n"].to_numpy()
        order = np.argsort(keys)
        return keys[order], Subtree(keys[order], n[order])

    def tops(rows: pa.Table) -> pa.Table:
        byte, decision, zeros, ones, log = map(np.concatenate, zip(*tree(rows)[1].top()))
        return pa.table({"byte": byte.astype(np.int32), "decision": decision.astype(np.int32), "zeros": zeros,
                         "ones": ones, "log": log})

    shallow = (dealt.groupBy("part").applyInArrow(tops, "byte int, decision int, zeros double, ones double, log double")
               .groupBy("byte", "decision").agg(*[F.sum(c).alias(c) for c in ("zeros", "ones", "log")]))
    # At most 256 bytes by 255 decisions.
    collected = shallow.toArrow()
    mixed, left = solve_top({c: collected[c].to_numpy() for c in collected.column_names})

    def scores(rows: pa.Table) -> pa.Table:
        keys, solved = tree(rows)
        return pa.table({"key": keys, "value": np.rint(solved.log10(mixed, left) / _UNIT).astype(np.int64)})

    return dealt.groupBy("part").applyInArrow(scores, "key long, value long")


def score_documents(documents: DataFrame, folds: int = 10) -> DataFrame:
    """Learn from the documents whose id hashes outside fold 0 and score all of them.

    Returns one row per input row: ``doc_id``, ``held_out`` (crc32 of the id as text is a multiple of ``folds``),
    ``n_tokens`` (words and one end), ``n_known`` (those seen in training), ``train_tokens``, ``base_score`` (log10
    probability under smoothed word frequencies), ``score`` (under the context tree) and ``bits_per_byte``, its code length.
    A-Z are lower-cased. A null text counts as empty and codes only its end; a null id is held out; rows that repeat
    an id count each. With nothing to learn from every decision is even. An empty table returns no rows.
    """
    fold = F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds
    blocks = read_blocks(documents.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text").cast("binary"), F.lit(b"")).alias("text"),
        F.coalesce(fold != 0, F.lit(False)).alias("training")))
    keys = blocks.where("held is null").drop("held")
    counts = staged(keys.groupBy("key").agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("blocks")), "corpus-counts")
    words = counts.where("key < 0")
    total, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count_if(F.col("n") > 0)).first()
    # A word that no other block holds needs no answer: its block knows the count.
    values = (words.where("blocks > 1").select("key", F.col("n").alias("value"))
              .unionByName(sequence_scores(counts.where("key >= 0").select("key", "n"))))
    answered = keys.drop("n").join(staged(values, "corpus-values"), "key")

    def score(held: pa.Table, answers: pa.Table) -> pa.Table:
        rows = pa.ipc.open_stream(held["held"][0].as_buffer()).read_all()
        block = Block(rows["text"].to_pylist())
        order = np.argsort(answers["key"].to_numpy().view(np.uint64))
        key, value = answers["key"].to_numpy().view(np.uint64)[order], answers["value"].to_numpy()[order]
        split = np.searchsorted(key, _WORD)
        scores = block.summed(key[:split], value[:split] * _UNIT)
        own, seen = block.counted_words(rows["training"].to_numpy())
        seen[np.searchsorted(own, key[split:])] = value[split:]
        n, sizes = len(block.ends), block.ends - block.starts
        tokens, known, base = np.zeros((3, n))
        for found, of in block.words():
            times = seen[np.searchsorted(own, found)]
            tokens += np.bincount(of, minlength=n)
            known += np.bincount(of, times > 0, n)
            base += np.bincount(of, np.log10((times + 0.1) / (total + 0.1 * (distinct + 1))), n)
        release_memory()
        return pa.table({
            "doc_id": rows["doc_id"], "held_out": pa.array(~rows["training"].to_numpy()),
            "n_tokens": tokens.astype(np.int64), "n_known": known.astype(np.int64), "train_tokens": np.full(n, total, np.int64),
            "base_score": base, "score": scores, "bits_per_byte": -scores * _LN10 / _LOG2 / (sizes + 1)})

    return (blocks.where("held is not null").select(F.col("block").alias("of"), "held").groupBy("of")
            .cogroup(answered.groupBy("block"))
            .applyInArrow(score, "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, "
                                 "base_score double, score double, bits_per_byte double"))
