"""Packing of whole documents into as few sequences as possible by the sum-of-squares rule."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from statmart.llm.encoder import byte_encoder
from statmart.llm.hashing import text_slices


class GapPacker:
    """Open sequences by what is left in them, kept so that no gap becomes too common.

    A document goes where the sum of squared numbers of open sequences per gap is least afterwards;
    of equal gaps, to the smallest. A new sequence is opened only when the document fits nowhere.
    """

    def __init__(self, window: int, first: int = 0) -> None:
        self.window, self.next = window, first
        self.count = np.zeros(window + 1, np.int64)
        self.open: dict[int, list[int]] = {}

    def place(self, size: int) -> tuple[int, int]:
        """The sequence for `size` more tokens, and how many it holds already."""
        fits = self.count[size:]
        change = 2 * self.count[: len(fits)] + 2 - 2 * fits  # a gap g becomes g - size
        change[0] = 1 - 2 * fits[0]  # a full sequence is no longer open
        at = int(np.where(fits > 0, change, np.iinfo(np.int64).max).argmin())
        if fits[at]:
            gap = at + size
            sequence = self.open[gap].pop()
            self.count[gap] -= 1
        else:
            gap, sequence = self.window, self.next
            self.next += 1
        if gap > size:
            self.count[gap - size] += 1
            self.open.setdefault(gap - size, []).append(sequence)
        return sequence, self.window - gap


def pack_whole_documents(docs: DataFrame, tokenizer: str, end_id: int, window: int = 2048, key: str = "doc_id", held: int = 4_000_000) -> DataFrame:
    """Pack the token ids of all documents into sequences of at most `window` tokens, cutting only longer ones.

    Gives one row per piece: the key, `piece` from 0, `start` (ids of the document before it),
    `length`, `sequence_id`, `offset` in the sequence, and the ids as little-endian unsigned 32-bit
    integers in `tokens`. A document's ids end with `end_id`. A longer one is cut into pieces of
    `window` tokens, of which only the first may be shorter. A null or empty text has the end id
    alone; repeated rows are packed as often as they occur.

    Every input partition is packed by its own task, so nothing is shuffled. A task holds the ids of
    about `held` tokens and places these documents from the longest to the shortest; sequences with
    room stay open for the next ones, but only their numbers and gaps are kept.
    """
    schema = T.StructType([
        T.StructField(key, T.StringType()),  # text, as pandas has no integers with nulls
        T.StructField("piece", T.IntegerType()),
        *[T.StructField(c, T.LongType()) for c in ("start", "length", "sequence_id", "offset")],
        T.StructField("tokens", T.BinaryType()),
    ])

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = byte_encoder(tokenizer)
        packer = GapPacker(window, TaskContext.get().partitionId() << 40)
        waiting: list[tuple] = []  # key, piece, start, ids

        def placed() -> Iterator[pd.DataFrame]:
            waiting.sort(key=lambda row: -len(row[3]))
            for a in range(0, len(waiting), 1000):
                rows = [(k, piece, start, len(ids), *packer.place(len(ids)), ids.tobytes()) for k, piece, start, ids in waiting[a : a + 1000]]
                yield pd.DataFrame(rows, columns=schema.names)
            waiting.clear()

        tokens = 0
        for batch in batches:
            keys, texts = batch[key].tolist(), batch["text"].fillna("").tolist()
            for a, b in text_slices(texts):
                ids, lengths = encoder.encode(texts[a:b], end_id)
                for k, own in zip(keys[a:b], np.split(ids.astype("<u4"), np.cumsum(lengths)[:-1]), strict=True):
                    first = (len(own) - 1) % window + 1
                    cuts = range(first, len(own), window)
                    waiting += [(k, i, start, part) for i, (start, part) in enumerate(zip([0, *cuts], np.split(own, cuts), strict=True))]
                tokens += len(ids)
                if tokens >= held:
                    yield from placed()
                    tokens = 0
        yield from placed()

    packed = docs.select(F.col(key).cast("string"), "text").mapInPandas(pack, schema)
    return packed.withColumn(key, F.col(key).cast(docs.schema[key].dataType))
