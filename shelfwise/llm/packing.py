"""Packing documents into training sequences with little padding, in their order.

Documents are joined in the order of the input and cut into sequences of at
most ``length`` tokens. Dynamic programming chooses the cuts among the ends of
documents and sentences so that padding plus a penalty for each cut document is
least. A sequence is padded to ``length`` unless its own length is a power of
two. As padding falls by one with each token, the best earlier cut within the
window is the front of a monotone queue, and each cut costs constant time.

Each task packs the rows that it reads, so nothing is shuffled; sequence ids
are unique over tasks. Only a task's last sequences can be short.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.tables import slices
from shelfwise.llm.tokens import encoder, read_tokenizer

END = 2
#: Cost of a cut within a document, in tokens of padding: after a sentence, and elsewhere.
SENTENCE_PENALTY, BREAK_PENALTY = 8, 64
#: Sequences packed at once; the last one's rows wait for the rows that follow.
BLOCK = 128
SCHEMA = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"


def cut_points(ends: np.ndarray, sentences: np.ndarray, length: int) -> tuple[list[int], list[int]]:
    """Places where a cut is allowed, ascending from 0, and the penalty of each.

    ``ends`` are the documents' ends and ``sentences`` the sentences' ends, both
    as token counts. Of sentence ends closer than ``length / 128`` only one is
    used. Stretches without any end get plain breaks, so that every window has a cut.
    """
    last = int(ends[-1])
    close = max(1, length // 128)
    sentences = sentences[np.flatnonzero(np.diff(sentences // close, prepend=-1))]
    breaks = np.arange(0, last, max(1, length // 4))
    points = np.concatenate([ends, sentences, breaks])
    costs = np.repeat([0, SENTENCE_PENALTY, BREAK_PENALTY], [len(ends), len(sentences), len(breaks)])
    order = np.lexsort((costs, points))
    points, costs = points[order], costs[order]
    first = np.diff(points, prepend=-1) > 0
    return points[first].tolist(), costs[first].tolist()


def best_cuts(points: list[int], costs: list[int], length: int, whole: bool) -> list[int]:
    """Cuts from 0 on of the least total cost of padding and penalties.

    ``whole``: the last point must be a cut. Otherwise what follows the last
    cut, less than a window, is left for later.
    """
    cost, back = [0] * len(points), [0] * len(points)
    queue: deque[tuple[int, int]] = deque([(0, 0)])  # (cost + point, index), both ascending
    for i in range(1, len(points)):
        at = points[i]
        while points[queue[0][1]] < at - length:
            queue.popleft()
        best, source = queue[0]
        cost[i], back[i] = best + length - at + costs[i], source
        key = cost[i] + at
        while queue and queue[-1][0] >= key:
            queue.pop()
        queue.append((key, i))
    i = len(points) - 1
    if not whole:  # the best cut of the last full window
        i = min((j for j in range(1, len(points)) if points[j] > points[-1] - length), key=cost.__getitem__)
    cuts = [i]
    while i:
        i = back[i]
        cuts.append(i)
    return [points[i] for i in reversed(cuts)]


class Packer:
    """Packs the documents of one task in the order in which they are added."""

    def __init__(self, task: int, length: int, sentence_ids: np.ndarray) -> None:
        self.length, self.sentence_ids = length, sentence_ids
        self.sequence = task << 33
        self.docs: list[tuple[int | None, int, int, np.ndarray]] = []  # id, first token, all tokens, ids from there
        self.tokens = 0

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        self.docs.append((doc_id, 0, len(ids), ids))
        self.tokens += len(ids)

    def pack(self, whole: bool) -> list[tuple]:
        """Pieces of the sequences that are complete; of all that remains if ``whole``."""
        if not self.docs:
            return []
        ids = np.concatenate([d[3] for d in self.docs])
        ends = np.cumsum([len(d[3]) for d in self.docs])
        sentences = np.flatnonzero(np.isin(ids, self.sentence_ids)) + 1
        cuts = best_cuts(*cut_points(ends, sentences[sentences < len(ids)], self.length), self.length, whole)
        if whole:
            cuts = self._fill_powers(cuts)
        pieces, left, k, begin = [], [], 0, 0
        for (doc_id, start, total, own), end in zip(self.docs, ends.tolist()):
            at = begin
            while at < end and at < cuts[-1]:
                while cuts[k + 1] <= at:
                    k += 1
                stop = min(end, cuts[k + 1])
                pieces.append((doc_id, start + at - begin, stop - at, total, self.sequence + k, at - cuts[k],
                               own[at - begin:stop - begin].tobytes()))
                at = stop
            if at < end:
                left.append((doc_id, start + at - begin, total, own[at - begin:].copy()))
            begin = end
        self.sequence += len(cuts) - 1
        self.docs, self.tokens = left, len(ids) - cuts[-1]
        return pieces

    def _fill_powers(self, cuts: list[int]) -> list[int]:
        """The cuts with the last sequence split at powers of two, which need no padding."""
        start, end = cuts[-2], cuts[-1]
        out = cuts[:-1]
        while (n := end - start) & (n - 1) and self.length - n > BREAK_PENALTY:
            start += 1 << n.bit_length() - 1
            out.append(start)
        return [*out, end]


def pack_documents(docs: DataFrame, tokenizer: str, length: int = 4096, end: int = END) -> DataFrame:
    """Pieces of documents in sequences of at most ``length`` tokens.

    ``docs`` has doc_id and text; ``tokenizer`` is the path of a tokenizers JSON
    file; the id ``end`` follows each document. A piece has its document
    (``doc_id``, ``start``, ``length``, ``doc_tokens``), its place (``sequence_id``,
    ``offset``) and its ``ids`` (little-endian unsigned 32-bit). Null and empty
    texts are the end id alone. Rows that repeat a doc_id are separate documents.
    """
    spec = read_tokenizer(tokenizer)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(spec).encode
        tail = np.array([end], "<u4").tobytes()
        stops = [np.frombuffer(encode(mark), "<u4")[-1] for mark in ".!?"]
        packer = Packer(TaskContext.get().partitionId(), length, np.array(stops, "<u4"))
        for part in slices(batches, "text"):
            for doc_id, text in zip(part.column("doc_id").to_pylist(), part.column("text").to_pylist()):
                packer.add(doc_id, np.frombuffer(encode(text) + tail, "<u4"))
                if packer.tokens >= BLOCK * length:
                    yield _batch(packer.pack(whole=False))
        yield _batch(packer.pack(whole=True))

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, SCHEMA)


def _batch(pieces: list[tuple]) -> pa.RecordBatch:
    names = [f.split()[0] for f in SCHEMA.split(", ")]
    columns = list(zip(*pieces)) or [()] * len(names)
    return pa.RecordBatch.from_arrays([*(pa.array(c, pa.int64()) for c in columns[:-1]),
                                       pa.array(columns[-1], pa.binary())], names=names)
