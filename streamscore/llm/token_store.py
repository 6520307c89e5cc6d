"""Token ids of whole documents stored as ORC, in document order.

Ids are integer columns, which ORC run-length encodes by stripe. Files hold ascending, disjoint ranges of document ids,
with row indexes and a Bloom filter on the id, so a reader skips files, stripes and row groups that can't hold
the documents it asks for, and whole stripes are read in parallel.
"""

from __future__ import annotations

import os
import re
import zlib
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from streamscore.llm.common import staged, text_of

ORC_OPTIONS = {"orc.stripe.size": str(64 << 20), "orc.row.index.stride": "1000", "orc.create.index": "true",
               "orc.bloom.filter.columns": "doc_id", "orc.bloom.filter.fpp": "0.01", "compression": "zstd"}
# Text encoded at once; a longer text is encoded by itself.
BATCH_BYTES = 8 << 20
# Distinct words encoded at once: the tokenizer holds many times their size while it works.
LINE_WORDS = 1 << 14
_LONG_GAP = re.compile(r" (?:\s|$)")
_encoders: dict[str, WordEncoder] = {}


class WordEncoder:
    """Encodes texts a word at a time, each distinct word of a batch once.

    A byte-level tokenizer starts a new piece at every space that stands between visible text, so the ids of a text cut at
    such spaces are those of its words in order. The distinct words are encoded together as one text.
    """

    def __init__(self, tokenizer: str):
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_str(tokenizer)
        # Whether each id stands for bytes that begin with a space, which byte-level vocabularies write as U+0120.
        vocabulary = self.tokenizer.get_vocab()
        self.spaced = np.zeros(max(vocabulary.values()) + 1, bool)
        self.spaced[[number for piece, number in vocabulary.items() if piece[:1] == chr(0x120)]] = True

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        # The part before the first space, or all of a text that can't be cut, is encoded as it is.
        heads, tails = zip(*[(text, "") if _LONG_GAP.search(text) else text.partition(" ")[::2] for text in texts])
        rest = pc.split_pattern(pa.array(tails, pa.large_string()), " ")
        held = np.where([not tail for tail in tails], 0, np.diff(rest.offsets.to_numpy()))
        coded = rest.values.filter(pc.not_equal(rest.values, "")).dictionary_encode()
        del rest, tails
        ids, starts, sizes = self._words(coded.dictionary)
        place = coded.indices.to_numpy()
        # Ids of every word in turn, copied from those of the distinct words.
        lengths = sizes[place]
        ends = np.cumsum(lengths, dtype=np.int32)
        found = ids[np.repeat(starts[place] - ends + lengths, lengths) + np.arange(lengths.sum(), dtype=np.int32)]
        cuts = np.concatenate(([0], ends))[np.concatenate(([0], np.cumsum(held)))]
        return [np.concatenate((head, found[a:b])) for head, a, b in zip(self._ids(list(heads)), cuts[:-1], cuts[1:])]

    def _words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids of distinct words with a space before each, and where those of every word start and how many there are."""
        cuts = np.append(np.arange(0, len(words), LINE_WORDS), len(words)).astype(np.int32)
        lines = pc.binary_join(pa.ListArray.from_arrays(cuts, words), pa.scalar(" ", words.type))
        ids = np.concatenate([np.zeros(0, np.uint32), *(self._ids([" " + line.as_py()])[0] for line in lines)])
        starts = np.flatnonzero(self.spaced[ids]).astype(np.int32)
        return ids, starts, np.diff(np.append(starts, len(ids))).astype(np.int32)

    def _ids(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(encoding.ids, np.uint32)
                for encoding in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]


def _encoder(tokenizer: str) -> WordEncoder:
    """One encoder per Python worker and tokenizer, kept between tasks."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark already runs a task on every core
    if tokenizer not in _encoders:
        _encoders[tokenizer] = WordEncoder(tokenizer)
    return _encoders[tokenizer]


def write_tokens(documents: DataFrame, path: str, tokenizer_file: str, end_id: int = 2) -> None:
    """Encode the whole text of every document, append ``end_id`` and write ORC files below ``path``.

    Columns: ``doc_id``, ``ids`` and ``position``, which rises with the row through all files. A null text counts as
    empty; null ids come first; rows that repeat an id are written in any order.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        tokenizer = documents.sparkSession.sparkContext.broadcast(file.read())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = _encoder(tokenizer.value), np.array([end_id], "<u4")
        for batch in batches:
            held = np.cumsum(pc.binary_length(batch["text"]).to_numpy(), dtype=np.int64) // BATCH_BYTES
            cuts = np.concatenate(([0], np.flatnonzero(np.diff(held)) + 1, [batch.num_rows]))
            for start, stop in zip(cuts[:-1].tolist(), cuts[1:].tolist()):
                part = batch.slice(start, stop - start)
                rows = [np.concatenate((ids, end)) for ids in encoder.encode(part["text"].to_pylist())]
                offsets = np.concatenate(([0], np.cumsum([len(ids) for ids in rows]))).astype(np.int32)
                ids = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(rows).astype(np.int32)))
                yield pa.RecordBatch.from_arrays([part["doc_id"], ids], ["doc_id", "ids"])

    ordered = (documents.select(F.col("doc_id").cast("long").alias("doc_id"), text_of().alias("text"))
               .repartitionByRange("doc_id").sortWithinPartitions("doc_id"))
    (ordered.mapInArrow(encode, "doc_id long, ids array<int>").withColumn("position", F.monotonically_increasing_id())
     .write.options(**ORC_OPTIONS).orc(path))


def read_tokens(spark: SparkSession, path: str, doc_ids: list[int] | None = None) -> DataFrame:
    """The stored rows; with ``doc_ids``, only files, stripes and row groups that may hold them are read."""
    rows = spark.read.schema("doc_id long, ids array<int>, position long").orc(path)
    return rows if doc_ids is None else rows.where(F.col("doc_id").isin(doc_ids))


def token_spans(tokens: DataFrame) -> DataFrame:
    """Place of each stored document in the stream of all ids: ``doc_id, start, n_tokens, ids_crc32``."""

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch["ids"]
            flat, ends = ids.values.to_numpy().astype("<u4"), ids.offsets.to_numpy()
            crcs = [zlib.crc32(flat[a:b]) for a, b in zip(ends[:-1], ends[1:])]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["position"], pa.array(np.diff(ends).astype(np.int64)), pa.array(crcs, pa.int64())],
                ["doc_id", "position", "n_tokens", "ids_crc32"])

    rows = staged(tokens.mapInArrow(digests, "doc_id long, position long, n_tokens long, ids_crc32 long")
                  .withColumn("file", F.shiftright("position", 33)), "token-spans")
    before = W.orderBy("file").rowsBetween(W.unboundedPreceding, -1)
    files = (rows.groupBy("file").agg(F.sum("n_tokens").alias("held"))
             .select("file", F.coalesce(F.sum("held").over(before), F.lit(0)).alias("earlier")))
    within = W.partitionBy("file").orderBy("position").rowsBetween(W.unboundedPreceding, -1)
    return (rows.join(files, "file")
            .select("doc_id", (F.col("earlier") + F.coalesce(F.sum("n_tokens").over(within), F.lit(0))).alias("start"),
                    "n_tokens", "ids_crc32"))
