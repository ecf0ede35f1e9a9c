"""How two tokenizers cut the same corpus: aligned groups of tokens, and which ids stand for each other.

Both tokenizers cut a text's bytes. Where both end a token they end a group, and
all tokens of a group are linked. Most groups hold one token of each with the same
bytes. A table from each id of A to B's id with the same bytes, made once, tells
such pairs from all others; they are counted in vectors as long as the vocabulary.
Only the irregular pairs are counted by a shuffle.

Neither tokenizer joins characters across a space that starts a word, or a letter
and the punctuation after it. So a word is aligned when first met, apart from its
punctuation, and a bounded dictionary keeps what came of it.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256
from operator import add
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from shelfwise.llm.tables import slices, stored
from shelfwise.llm.tokens import LATIN, MARKS, OTHER_SPACE, UNUSUAL, Words, read_tokenizer

#: Words kept per Python worker, about 200 MB.
WORDS = 250_000
#: Most irregular pairs that are looked up in tasks instead of joined.
FREQUENT = 200_000
NO_TOKENS = ("", 0, 0, 0, 0, 1, b"")


class Aligner(dict):
    """Aligned words, those of a text found when it first needs them.

    A word stands for itself with the space before it; a carriage return at its
    start says that there is none. Its value holds the groups as text, the numbers
    of A tokens, B tokens, groups and links, 1 where the tokens don't give back
    the text (else 0), and the links as pairs of 32-bit ids.
    """

    def __init__(self, spec: str, model: bytes) -> None:
        super().__init__()
        self.tokenizer, self.pieces = Tokenizer.from_str(spec), SentencePieceProcessor(model_proto=model)
        self.tokenizer.encode_special_tokens = True
        self.words = Words(self.tokenizer, True)
        letters = {c: bytes([b]) for b, c in self.words.letters.items()}
        size = self.tokenizer.get_vocab_size()
        self.a = [b"".join(letters.get(c, c.encode()) for c in self.tokenizer.id_to_token(i)) for i in range(size)]
        self.size_a = list(map(len, self.a))
        self.b = [bytes([int(p[3:5], 16)]) if self.pieces.is_byte(i) else p.replace("▁", " ").encode()
                  for i, p in enumerate(map(self.pieces.id_to_piece, range(len(self.pieces))))]
        self.size_b = list(map(len, self.b))

    def same(self) -> np.ndarray:
        """B's id with the same bytes for each id of A; -1 where there is none."""
        ids = {b: i for i, b in reversed(list(enumerate(self.b))) if not self.pieces.is_control(i) and not self.pieces.is_unknown(i)}
        return np.array([ids.get(a, -1) for a in self.a])

    def align(self, text: str, a: list[int], b: list[int]) -> tuple:
        if b"".join([self.b[i] for i in b]) != text.encode():  # A has a token for every byte
            return NO_TOKENS
        groups, links, ids_b, end_a, end_b = [], [], iter(b), 0, 0
        size_a, size_b, own, others = self.size_a, self.size_b, [], []
        for i in a:
            own.append(i)
            end_a += size_a[i]
            while end_b < end_a:
                j = next(ids_b)
                others.append(j)
                end_b += size_b[j]
            if end_a == end_b:
                if len(own) == len(others) == 1:
                    groups.append(f"{i}|{j}")
                    links += (i, j)
                else:
                    groups.append(f"{','.join(map(str, own))}|{','.join(map(str, others))}")
                    links += [x for p in own for q in others for x in (p, q)]
                own, others = [], []
        return ";".join(groups), len(a), len(b), len(groups), len(links) // 2, 0, array("i", links).tobytes()

    def learn(self, words: set[str]) -> None:
        """Aligns new words. B takes all of them in one call, as a call costs more than a word."""
        cut = {w: core for w in words if (core := w.rstrip(MARKS)) != w and LATIN.fullmatch(core)}
        parts = {x for w, core in cut.items() for x in (core, "\r" + w[len(core):])}
        new = [w for w in (words - cut.keys()) | parts if w not in self]
        texts = [w[1:] if w[:1] == "\r" else " " + w for w in new]
        # B puts a space before its input: a line feed, which joins nothing, keeps that apart
        for word, text, b in zip(new, texts, self.pieces.encode(["\n" + t for t in texts], num_threads=1)):
            self[word] = self.align(text, self.words.ids(word) if text else [], b[2:])
        for word, core in cut.items():
            (strings, *numbers, links), (more, *others, last) = self[core], self["\r" + word[len(core):]]
            self[word] = (f"{strings};{more}", *map(add, numbers, others), links + last)

    def parts(self, text: str) -> list[tuple]:
        """What came of the words of a text, or of the text as a whole where its white space is unusual."""
        if len(self) > WORDS:
            self.clear()
        if (UNUSUAL.search(text) or "  " in text or "\n " in text or "\n\n\n" in text or text[0] == " "
                or text[-1] in " \n" or OTHER_SPACE.search(text)):
            return [self.align(" " + text, self.tokenizer.encode(" " + text, add_special_tokens=False).ids, self.pieces.encode(text))]
        words = text.replace("\n", " \r\n \r").split(" ")
        if new := {w for w in words if w not in self}:
            self.learn(new)
        return list(map(self.__getitem__, words))


@lru_cache(maxsize=1)
def aligner(spec: str, model: bytes) -> Aligner:
    """One aligner per Python worker, kept between its tasks."""
    return Aligner(spec, model)


def _lists(owner: np.ndarray, values: np.ndarray, n: int) -> pa.Array:
    """One list per owner 0..n-1 of its values; ``owner`` is ascending."""
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(owner, np.arange(n + 1)), pa.int32()), pa.array(values, pa.int32()))


def aligned_documents(docs: DataFrame, tokenizer: str, piece_model: str) -> DataFrame:
    """How tokenizer A (a byte-level BPE file) and B (a SentencePiece BPE model) cut each row of ``docs`` (doc_id, text).

    Both encode a space and the whole text. Returns ``n_a``, ``n_b`` tokens,
    ``n_groups``, ``n_links``, ``groups`` (SHA-256 of the groups' ids, written
    ``a1,a2|b1;a3|b2``), and the different linked pairs ``a``, ``b`` with how often
    each occurs (``times``). Null and empty texts, and those that a tokenizer
    doesn't give back byte for byte, have no tokens: zeros, '' and empty lists.
    """
    spec, model = read_tokenizer(tokenizer), Path(piece_model).read_bytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = aligner(spec, model)
        for part in slices(batches, "text"):
            counts, digests, links = np.zeros((part.num_rows, 5), np.int64), [], []
            for i, text in enumerate(part.column("text").to_pylist()):
                parts = known.parts(text) if text else [NO_TOKENS]
                strings, *numbers, pairs = zip(*parts)
                if any(numbers[4]):
                    digests.append("")
                    links.append(b"")
                    continue
                counts[i] = [sum(x) for x in numbers]
                digests.append(sha256(";".join(filter(None, strings)).encode()).hexdigest())
                links.append(b"".join(pairs))
            pairs = np.frombuffer(b"".join(links), np.int32).reshape(-1, 2).astype(np.int64)
            owner = np.repeat(np.arange(part.num_rows), [len(x) // 8 for x in links])
            order = np.argsort((owner << 44) + (pairs[:, 0] << 22) + pairs[:, 1])
            owner, pairs = owner[order], pairs[order]
            new = np.flatnonzero((np.diff(owner, prepend=-1) != 0) | np.any(np.diff(pairs, axis=0, prepend=-1), axis=1))
            owner, times = owner[new], np.diff(new, append=len(order))
            yield pa.RecordBatch.from_arrays(
                [part.column("row"), part.column("doc_id"), *(pa.array(counts[:, k]) for k in range(4)), pa.array(digests, pa.string()),
                 *(_lists(owner, x, part.num_rows) for x in (pairs[new, 0], pairs[new, 1], times))],
                names=["row", "doc_id", "n_a", "n_b", "n_groups", "n_links", "groups", "a", "b", "times"])

    texts = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return texts.mapInArrow(run, "row long, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups string, "
                                 "a array<int>, b array<int>, times array<int>")


def _flat(part: pa.RecordBatch, name: str) -> np.ndarray:
    return part.column(name).flatten().to_numpy(zero_copy_only=False).astype(np.int64)


def pair_counts(aligned: DataFrame, same: np.ndarray) -> DataFrame:
    """In how many documents each pair of ids (``a``, ``b``) is linked (``n``), from :func:`aligned_documents`.

    ``same`` marks the pairs with the same bytes.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        regular = np.zeros(len(same), np.int64)
        for part in batches:
            a, b = _flat(part, "a"), _flat(part, "b")
            alike = same[a] == b
            regular += np.bincount(a[alike], minlength=len(same))
            pairs, n = np.unique((a[~alike] << 32) + b[~alike], return_counts=True)
            yield rows(pairs >> 32, pairs & 0xFFFFFFFF, n, False)
        a = np.flatnonzero(regular)
        yield rows(a, same[a], regular[a], True)

    def rows(a: np.ndarray, b: np.ndarray, n: np.ndarray, alike: bool) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([*map(pa.array, (a, b, n, np.full(len(a), alike)))], names=["a", "b", "n", "same"])

    found = aligned.select("a", "b").mapInArrow(run, "a long, b long, n long, same boolean")
    return found.groupBy("a", "b", "same").agg(F.sum("n").alias("n"))


def alignment_strength(docs: DataFrame, tokenizer: str, piece_model: str) -> DataFrame:
    """:func:`aligned_documents` with how common each document's links are in the whole corpus.

    ``count_sum`` adds up the links' document counts; ``n_best`` counts the links
    that no other partner of their A id beats. Pairs with the same bytes, and
    frequent ones, of which there are at most :data:`FREQUENT`, are looked up in
    the tasks; the rare rest is joined.
    """
    same = Aligner(read_tokenizer(tokenizer), Path(piece_model).read_bytes()).same()
    aligned = stored(aligned_documents(docs, tokenizer, piece_model), "aligned")
    counts = stored(pair_counts(aligned, same), "pair-counts")
    tops = counts.groupBy("a").agg(F.max("n").alias("top"))  # as long as the vocabulary
    best = np.zeros(len(same), np.int64)
    for a, top in tops.collect():
        best[a] = top
    total = counts.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    # no more than FREQUENT pairs can each have this share of the total
    table = counts.filter(F.col("same") | (F.col("n") * FREQUENT >= total)).select("a", "b", "n").toPandas().to_numpy(np.int64).reshape(-1, 3)
    keys = (table[:, 0] << 32) + table[:, 1]
    order = np.argsort(keys)
    keys, found_n = np.append(keys[order], -1), np.append(table[order, 2], 0)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in batches:
            a, b, times = (_flat(part, c) for c in ("a", "b", "times"))
            owner = np.repeat(np.arange(part.num_rows), part.column("a").value_lengths().to_numpy())
            key = (a << 32) + b
            at = np.searchsorted(keys[:-1], key)
            known = keys[at] == key
            n = np.where(known, found_n[at], 0)
            sums = np.zeros((2, part.num_rows), np.int64)
            np.add.at(sums[0], owner, n * times)
            np.add.at(sums[1], owner, times * (known & (n == best[a])))
            rare = ~known
            yield pa.RecordBatch.from_arrays(
                [part.column("row"), pa.array(sums[0]), pa.array(sums[1]), *(_lists(owner[rare], x[rare], part.num_rows) for x in (a, b, times))],
                names=["row", "count_sum", "n_best", "a", "b", "times"])

    looked = stored(aligned.select("row", "a", "b", "times")
                    .mapInArrow(run, "row long, count_sum long, n_best long, a array<int>, b array<int>, times array<int>"), "looked-up")
    rare = (looked.select("row", F.explode(F.arrays_zip("a", "b", "times")).alias("link")).select("row", "link.*")
            .join(counts.join(tops, "a"), ["a", "b"])
            .select("row", (F.col("n") * F.col("times")).alias("count_sum"),
                    F.when(F.col("n") == F.col("top"), F.col("times")).otherwise(0).cast("long").alias("n_best")))
    sums = looked.select("row", "count_sum", "n_best").unionByName(rare).groupBy("row").agg(
        F.sum("count_sum").alias("count_sum"), F.sum("n_best").alias("n_best"))
    return aligned.join(sums, "row").drop("row")
