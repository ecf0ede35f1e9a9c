"""Token ids of a corpus as compact binary files that can be read from any block.

A file holds ids in blocks of 256. Each block stores its smallest id and the
differences to it, packed at the width that suffices for nine tenths of them;
the rest are patched from a list of exceptions. An index gives the start of
every block, so a range of ids is read without the blocks before it.

Files are rows of a Parquet table, which Spark's writers commit as a whole and
any storage can hold. They follow the documents' order: tasks hold ascending
ranges of doc_id, and each file says where it starts within its task.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.llm.tables import slices, stored
from shelfwise.llm.tokens import encoder, read_tokenizer

MAGIC = b"PFOR"
BLOCK = 256
LANES = BLOCK // 64
#: Share of a block's ids that its packed width must hold.
PERCENTILE = 0.9
#: Ids per file, about 2 MB.
FILE_IDS = 1 << 20
FILES = "task int, first long, n_ids long, doc_ids array<long>, lengths array<long>, data binary"


def pack(ids: np.ndarray) -> bytes:
    """The file of an array of unsigned 32-bit ids."""
    n = len(ids)
    blocks = np.pad(ids, (0, -n % BLOCK), mode="edge" if n else "constant").reshape(-1, BLOCK)
    low = blocks.min(axis=1) if n else np.zeros(0, "<u4")
    rest = (blocks - low[:, None]).astype(np.uint64)
    at = int(PERCENTILE * (BLOCK - 1))
    widths = np.ceil(np.log2(np.partition(rest, at, axis=1)[:, at].astype(float) + 1)).astype("<u1")
    block, place = np.nonzero(rest >> widths[:, None].astype(np.uint64))
    exceptions = rest[block, place].astype("<u4")
    starts = np.concatenate([[0], np.cumsum(widths.astype("<u8") * LANES)]).astype("<u8")
    words = np.zeros(int(starts[-1]), "<u8")
    for width in np.unique(widths[widths > 0]).tolist():
        rows = np.flatnonzero(widths == width)
        values = (rest[rows] & np.uint64((1 << width) - 1)).reshape(-1, 64, LANES)
        packed = np.zeros((len(rows), width, LANES), np.uint64)
        for i in range(64):
            word, shift = divmod(i * width, 64)
            packed[:, word] |= values[:, i] << np.uint64(shift)
            if shift + width > 64:
                packed[:, word + 1] |= values[:, i] >> np.uint64(64 - shift)
        words[starts[rows].astype(np.int64)[:, None] + np.arange(width * LANES)] = packed.reshape(len(rows), -1)
    counts = np.concatenate([[0], np.cumsum(np.bincount(block, minlength=len(low)))]).astype("<u4")
    return b"".join([MAGIC, struct.pack("<QI", n, len(low)), low.astype("<u4").tobytes(), widths.tobytes(),
                     starts.tobytes(), counts.tobytes(), place.astype("<u1").tobytes(), exceptions.tobytes(),
                     words.tobytes()])


def unpack(data: bytes, start: int = 0, stop: int | None = None) -> np.ndarray:
    """Ids ``start`` to ``stop`` of a file, reading only the blocks that hold them."""
    if data[:4] != MAGIC:
        raise ValueError("not a token id file")
    n, n_blocks = struct.unpack_from("<QI", data, 4)
    at = 16

    def take(kind: str, count: int) -> np.ndarray:
        nonlocal at
        found = np.frombuffer(data, kind, count, at)
        at += found.nbytes
        return found

    low, widths, starts = take("<u4", n_blocks), take("<u1", n_blocks), take("<u8", n_blocks + 1)
    counts = take("<u4", n_blocks + 1)
    places, exceptions = take("<u1", int(counts[-1])), take("<u4", int(counts[-1]))
    words = take("<u8", int(starts[-1]))
    stop = min(n, n if stop is None else stop)
    a, b = start // BLOCK, -(-stop // BLOCK)
    if start >= stop:
        return np.zeros(0, "<u4")
    out = np.zeros((b - a, BLOCK), np.uint64)
    for width in np.unique(widths[a:b]).tolist():
        if not width:
            continue
        rows = np.flatnonzero(widths[a:b] == width)
        packed = words[starts[a + rows].astype(np.int64)[:, None] + np.arange(width * LANES)]
        packed = packed.reshape(-1, width, LANES)
        values = np.zeros((len(rows), 64, LANES), np.uint64)
        for i in range(64):
            word, shift = divmod(i * width, 64)
            values[:, i] = packed[:, word] >> np.uint64(shift)
            if shift + width > 64:
                values[:, i] |= packed[:, word + 1] << np.uint64(64 - shift)
        out[rows] = (values & np.uint64((1 << width) - 1)).reshape(-1, BLOCK)
    patched = slice(int(counts[a]), int(counts[b]))
    out[np.repeat(np.arange(b - a), np.diff(counts[a:b + 1])), places[patched]] = exceptions[patched]
    ids = (out + low[a:b, None]).astype("<u4").reshape(-1)
    return ids[start - a * BLOCK:stop - a * BLOCK]


def write_token_files(docs: DataFrame, tokenizer: str, end: int = 2) -> DataFrame:
    """Writes the ids of ``docs`` (doc_id, text) in ascending doc_id order; returns the table of files.

    The id ``end`` follows each document; null and empty texts are that id
    alone. Documents without a doc_id come first, those that share one in any order.
    """
    spec = read_tokenizer(tokenizer)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, tail = encoder(spec).encode, np.array([end], "<u4").tobytes()
        task, first, size = TaskContext.get().partitionId(), 0, 0
        doc_ids: list[int | None] = []
        texts: list[bytes] = []

        def file() -> pa.RecordBatch:
            row = (task, first, size, doc_ids, [len(t) // 4 for t in texts], pack(np.frombuffer(b"".join(texts), "<u4")))
            kinds = [pa.int32(), pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary()]
            return pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip(row, kinds)],
                                              names=[f.split()[0] for f in FILES.split(", ")])

        for part in slices(batches, "text"):
            for doc_id, text in zip(part.column("doc_id").to_pylist(), part.column("text").to_pylist()):
                doc_ids.append(doc_id)
                texts.append(encode(text) + tail)
                size += len(texts[-1]) // 4
                if size >= FILE_IDS:
                    yield file()
                    first, size, doc_ids, texts = first + size, 0, [], []
        if texts:
            yield file()

    ordered = (docs.select(F.col("doc_id").cast("long"), "text")
               .repartitionByRange("doc_id").sortWithinPartitions("doc_id"))
    return stored(ordered.mapInArrow(run, FILES), "token-files")


def read_token_files(files: DataFrame) -> DataFrame:
    """``doc_id``, ``start`` (ids of all documents before), ``n_tokens`` and ``ids`` per document, decoded."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                get = lambda name: batch.column(name)[row].as_py()
                lengths, ids = np.array(get("lengths"), np.int64), unpack(get("data")).tobytes()
                stops = np.cumsum(lengths)
                starts = stops - lengths
                texts = [ids[4 * a:4 * b] for a, b in zip(starts.tolist(), stops.tolist())]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(get("doc_ids"), pa.int64()), pa.array(starts + get("start")), pa.array(lengths),
                     pa.array(texts, pa.binary())], names=["doc_id", "start", "n_tokens", "ids"])

    # one row per task that wrote: small whatever the corpus
    tasks = files.groupBy("task").agg(F.sum("n_ids").alias("n"))
    before = tasks.select("task", (F.sum("n").over(Window.orderBy("task")) - F.col("n")).alias("before"))
    return (files.join(before, "task").withColumn("start", F.col("first") + F.col("before"))
            .select("start", "doc_ids", "lengths", "data")
            .mapInArrow(run, "doc_id long, start long, n_tokens long, ids binary"))
