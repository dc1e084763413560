"""Token ids in length-delimited binary record files, with an offset index for shuffled reads.

A file is a row of records. A record is the payload's length (8 bytes), a masked CRC-32C of these
8 bytes, the payload, and a masked CRC-32C of the payload; all numbers are little-endian. This is
the framing that TFRecord readers expect. A payload holds one document's ids, 2 bytes each if the
tokenizer has at most 65,536 ids, else 4.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from statmart.llm.encoder import word_encoder
from statmart.llm.hashing import text_slices

INDEX = "shard int, doc_id string, position long, size long, n_tokens long, before long"
_CHUNK = 64


@lru_cache(maxsize=1)
def _tables() -> tuple[np.ndarray, np.ndarray]:
    """CRC-32C of each byte value with 0 to 63 zero bytes after it; the same for a register shifted by 64 bytes."""
    step = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        step = np.where(step & 1, (step >> 1) ^ np.uint32(0x82F63B78), step >> 1)
    after = [step]
    for _ in range(_CHUNK + 3):
        after.append(step[after[-1] & 0xFF] ^ (after[-1] >> 8))
    return np.array(after[:_CHUNK][::-1]), np.array(after[_CHUNK - 4 : _CHUNK][::-1])


def crc32c(data: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """CRC-32C of runs of bytes that lie one after the other in `data`.

    Each run is cut into chunks of 64 bytes, filled up with zeros in front. All chunks are looked
    up at once; then the runs' registers take in one chunk each per step.
    """
    table, shift = _tables()
    chunks = -(-lengths // _CHUNK)
    last = np.cumsum(chunks)
    padded = np.zeros(int(chunks.sum()) * _CHUNK, np.uint8)
    for end, filled, n in zip(np.cumsum(lengths).tolist(), (last * _CHUNK).tolist(), lengths.tolist(), strict=True):
        padded[filled - n : filled] = data[end - n : end]
    # The register starts as all ones, which is the same as inverting the first four bytes.
    first = (last * _CHUNK - lengths)[:, None] + np.arange(4)
    inside = np.arange(4) < lengths[:, None]
    padded[first[inside]] ^= 0xFF
    columns = np.ascontiguousarray(padded.reshape(-1, _CHUNK).T)
    part = np.zeros(columns.shape[1], np.uint32)
    for i in range(_CHUNK):
        part ^= table[i].take(columns[i])
    order = np.argsort(-chunks, kind="stable")
    at, many = (last - chunks)[order], chunks[order]
    crc = np.zeros(len(lengths), np.uint32)
    for step in range(int(many[0]) if len(many) else 0):
        n = int(np.searchsorted(-many, -step, "left"))
        c = crc[:n]
        c = shift[0][c & 0xFF] ^ shift[1][(c >> 8) & 0xFF] ^ shift[2][(c >> 16) & 0xFF] ^ shift[3][c >> 24]
        crc[:n] = c ^ part[at[:n] + step]
    out = np.zeros_like(crc)
    out[order] = crc
    unread = np.uint64(0xFFFFFFFF) >> (8 * np.minimum(lengths, 4)).astype(np.uint64)  # of the ones, in runs under 4 bytes
    return ~(out ^ unread.astype(np.uint32))


def _masked(crc: np.ndarray) -> np.ndarray:
    return ((crc >> 15) | (crc << 17)) + np.uint32(0xA282EAD8)


def frame(payload: np.ndarray, lengths: np.ndarray) -> bytes:
    """The records, one after the other, of payloads that lie one after the other."""
    head = np.zeros(len(lengths), [("length", "<u8"), ("check", "<u4")])
    head["length"] = lengths
    head["check"] = _masked(crc32c(lengths.astype("<u8").view(np.uint8), np.full(len(lengths), 8)))
    heads, checks = head.tobytes(), _masked(crc32c(payload, lengths)).astype("<u4").tobytes()
    data, parts = payload.tobytes(), []
    for i, (end, n) in enumerate(zip(np.cumsum(lengths).tolist(), lengths.tolist(), strict=True)):
        parts += (heads[12 * i : 12 * i + 12], data[end - n : end], checks[4 * i : 4 * i + 4])
    return b"".join(parts)


def unframe(data: bytes, sizes: np.ndarray) -> list[bytes]:
    """The payloads of records of known sizes; a wrong length or checksum is an error."""
    ends = np.cumsum(sizes).tolist()
    payloads = [data[end - size + 12 : end - 4] for end, size in zip(ends, sizes.tolist(), strict=True)]
    if frame(np.frombuffer(b"".join(payloads), np.uint8), sizes - 16) != data:
        raise ValueError("a record's length or checksum is wrong")
    return payloads


def write_token_records(docs: DataFrame, folder: str, tokenizer: str, end_id: int, shards: int | None = None) -> DataFrame:
    """Tokenise all documents and write them in ascending `doc_id` order, one file per partition.

    Gives the index, one row per record: the file's number, the document, the record's position
    and size in bytes, its number of ids and the ids before it in the file. A task writes under a
    name of its own and the index names the file of the attempt that counted, so a repeated task
    does no harm. Each document ends with `end_id`; a null text counts as empty.
    """

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, store, path = word_encoder(tokenizer), *fs.FileSystem.from_uri(folder)
        width = "<u2" if encoder.tokenizer.get_vocab_size() <= 1 << 16 else "<u4"
        shard, name = TaskContext.get().partitionId(), f"{uuid.uuid4().hex}.records"
        position = before = 0
        store.create_dir(path)
        with store.open_output_stream(f"{path}/{name}") as out:
            for batch in batches:
                keys, texts = batch["doc_id"].tolist(), batch["text"].fillna("").tolist()
                for a, b in text_slices(texts):
                    ids, n = encoder.encode(texts[a:b], end_id)
                    payload = ids.astype(width).view(np.uint8)
                    out.write(frame(payload, n * np.dtype(width).itemsize))
                    sizes = n * np.dtype(width).itemsize + 16
                    ends, upto = np.cumsum(sizes), np.cumsum(n)
                    yield pd.DataFrame({"file": name, "shard": shard, "doc_id": keys[a:b], "position": position + ends - sizes, "size": sizes, "n_tokens": n, "before": before + upto - n})
                    position, before = position + int(ends[-1]), before + int(upto[-1])

    ordered = docs.select("doc_id", "text")
    ordered = ordered.repartitionByRange(shards, "doc_id") if shards else ordered.repartitionByRange("doc_id")
    index = ordered.sortWithinPartitions("doc_id").withColumn("doc_id", F.col("doc_id").cast("string"))
    index = index.mapInPandas(write, "file string, " + INDEX)
    return index.withColumn("doc_id", F.col("doc_id").cast(docs.schema["doc_id"].dataType))


def read_token_records(index: DataFrame, folder: str) -> DataFrame:
    """Read the records that the index rows name, in any order, and verify their checksums.

    Adds `tokens`, the ids as little-endian unsigned 32-bit integers. Neighbouring records are
    read in one go.
    """

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, path = fs.FileSystem.from_uri(folder)
        name, file = None, None
        for batch in batches:
            jump = (batch["file"] != batch["file"].shift()) | (batch["position"] != (batch["position"] + batch["size"]).shift())
            run = jump.cumsum() * (1 << 20) + batch["size"].groupby(jump.cumsum()).cumsum() // (1 << 22)
            for _, rows in batch.groupby(run, sort=False):
                if rows["file"].iloc[0] != name:
                    name = rows["file"].iloc[0]
                    file = store.open_input_file(f"{path}/{name}")
                data = file.read_at(int(rows["size"].sum()), int(rows["position"].iloc[0]))
                payloads = unframe(data, rows["size"].to_numpy())
                yield rows.assign(tokens=[np.frombuffer(p, f"<u{len(p) // n}").astype("<u4").tobytes() for p, n in zip(payloads, rows["n_tokens"], strict=True)])

    fields = "file string, " + INDEX + ", tokens binary"
    found = index.withColumn("doc_id", F.col("doc_id").cast("string")).mapInPandas(read, fields)
    return found.withColumn("doc_id", F.col("doc_id").cast(index.schema["doc_id"].dataType))


def with_global_start(records: DataFrame, index: DataFrame) -> DataFrame:
    """Add `start`: the ids of all documents before this one, over all files."""
    totals = index.groupBy("shard").agg(F.sum("n_tokens").alias("_ids"))
    earlier = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)  # one row per file
    starts = totals.select("shard", F.coalesce(F.sum("_ids").over(earlier), F.lit(0)).alias("_first"))
    return records.join(F.broadcast(starts), "shard").withColumn("start", F.col("_first") + F.col("before")).drop("_first")
