"""Packing of tokenised documents into training sequences by the sum-of-squares rule."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from statmart.llm.encoder import word_encoder
from statmart.llm.hashing import text_slices


@dataclass
class Piece:
    """Ids `start` to `start + length` of document number `document`."""

    document: int
    start: int
    length: int


class SumOfSquaresPacker:
    """Online bin packing: keep the fill levels of the open windows evenly spread.

    `open[h]` holds the open windows filled up to h, and `level[h]` their number. A document goes
    to the fill level for which the sum of squared numbers is least afterwards; a window that is
    filled exactly is closed. Documents longer than a window first fill whole windows.
    """

    def __init__(self, window: int) -> None:
        self.window = window
        self.level = np.zeros(window + 1, np.int64)
        self.open: dict[int, list[list[Piece]]] = {}

    def add(self, document: int, length: int) -> Iterator[list[Piece]]:
        """Place a document; gives the windows that this fills."""
        start = 0
        while length - start >= self.window:
            yield [Piece(document, start, self.window)]
            start += self.window
        size = length - start
        if not size:
            return
        # Change of the sum of squares when a window goes from level h to h + size.
        after = 2 * self.level[size:] + 1
        after[-1] = 0
        before = 1 - 2 * self.level[: self.window + 1 - size]
        before[0] = 0
        cost = np.where(self.level[: self.window + 1 - size] > 0, after + before, np.iinfo(np.int64).max)
        cost[0] = after[0]
        h = int(len(cost) - 1 - cost[::-1].argmin())  # of equal levels, the fullest
        pieces = self._pop(h) if h else []
        pieces.append(Piece(document, start, size))
        if h + size == self.window:
            yield pieces
        else:
            self._push(h + size, pieces)

    def close(self) -> Iterator[list[Piece]]:
        """Cut the emptiest open windows to fill the fullest; the last one is cut at powers of two."""
        left = [p for h in sorted(self.open, reverse=True) for pieces in self.open[h] for p in pieces]
        self.__init__(self.window)
        total = sum(p.length for p in left)
        sizes = [self.window] * (total // self.window)
        sizes += [1 << i for i in reversed(range(self.window.bit_length())) if total % self.window >> i & 1]
        left.reverse()
        for size in sizes:
            pieces = []
            while size:
                p = left.pop()
                if p.length > size:
                    left.append(Piece(p.document, p.start + size, p.length - size))
                    p = Piece(p.document, p.start, size)
                pieces.append(p)
                size -= p.length
            yield pieces

    def _pop(self, h: int) -> list[Piece]:
        self.level[h] -= 1
        pieces = self.open[h].pop()
        if not self.open[h]:
            del self.open[h]
        return pieces

    def _push(self, h: int, pieces: list[Piece]) -> None:
        self.level[h] += 1
        self.open.setdefault(h, []).append(pieces)


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int, window: int = 4096, key: str = "doc_id") -> DataFrame:
    """Pack the token ids of all documents into sequences of at most `window` tokens.

    Each input partition is packed by its own task in one pass, so nothing is shuffled and no
    task holds more than its open windows. One row per piece: the key, `start` (ids of the
    document before it), `length`, `doc_tokens`, `sequence_id`, `offset` in the sequence, and the
    ids as little-endian unsigned 32-bit integers in `tokens`. A document's ids end with `end_id`;
    a null or empty text has that id alone, and repeated rows are packed as often as they occur.
    Sequences are full, but for a few at the end of each partition whose lengths are powers of two.
    """
    schema = T.StructType(
        [T.StructField(key, T.StringType())]  # text, as pandas has no integers with nulls
        + [T.StructField(c, T.LongType()) for c in ("start", "length", "doc_tokens", "sequence_id", "offset")]
        + [T.StructField("tokens", T.BinaryType())]
    )

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, packer = word_encoder(tokenizer), SumOfSquaresPacker(window)
        first = sequence = TaskContext.get().partitionId() << 40
        waiting: dict[int, list] = {}  # document number: key, ids, ids not yet written
        rows: list[tuple] = []
        number = 0

        def write(pieces: list[Piece]) -> None:
            nonlocal sequence
            offset = 0
            for p in pieces:
                doc = waiting[p.document]
                ids = doc[1][p.start : p.start + p.length]
                rows.append((doc[0], p.start, p.length, len(doc[1]), sequence, offset, ids.tobytes()))
                offset += p.length
                doc[2] -= p.length
                if not doc[2]:
                    del waiting[p.document]
            sequence += 1

        def table() -> pd.DataFrame:
            out = pd.DataFrame(rows, columns=schema.names)
            rows.clear()
            return out

        for batch in batches:
            keys, texts = batch[key].tolist(), batch["text"].fillna("").tolist()
            for a, b in text_slices(texts):
                ids, lengths = encoder.encode(texts[a:b], end_id)
                for k, own in zip(keys[a:b], np.split(ids.astype("<u4"), np.cumsum(lengths)[:-1]), strict=True):
                    waiting[number] = [k, own.copy(), len(own)]
                    for pieces in packer.add(number, len(own)):
                        write(pieces)
                    number += 1
                yield table()
        for pieces in packer.close():
            write(pieces)
        assert not waiting and sequence - first < 1 << 40
        yield table()

    packed = docs.select(F.col(key).cast("string"), "text").mapInPandas(pack, schema)
    return packed.withColumn(key, F.col(key).cast(docs.schema[key].dataType))


def piece_digests(pieces: DataFrame) -> DataFrame:
    """Replace the ids of packed pieces by their CRC-32."""
    return pieces.withColumn("ids_crc32", F.crc32("tokens")).drop("tokens")
