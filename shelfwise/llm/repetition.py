"""Quality rules on repetition: how much of a text lies in repeated n-grams and lines.

Every word becomes a 64-bit hash. The hash of an n-gram rolls on from the
(n-1)-gram before it, one numpy step per length. A word is covered when it lies
in an n-gram that the text already had, and coverage is the covered words' share
of the characters, each counted once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.tables import slices

#: Largest share of characters inside repeated n-grams, by words in the n-gram. One repeated line of ten
#: words passes even in the shortest text allowed.
NGRAM_LIMITS = {5: 0.25, 6: 0.24, 7: 0.23, 8: 0.22, 9: 0.21, 10: 0.20}
#: Largest share of characters inside repeated lines.
LINE_LIMIT = 0.30
#: A text with fewer words, or with a larger percentage of words in repeated 3-word windows, fails at once.
MIN_WORDS, MAX_REPEAT_PERCENT = 50, 50

SPACE = b" \t\n\v\f\r"
SYMBOLS = b"#*$%&|<>"
STEP = np.uint64(0x9E3779B97F4A7C15)
FIELDS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
SHARES = ("ngram_coverage", "line_coverage")


def _repeated(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Whether each n-gram occurs twice or more, and whether it occurred before."""
    order = np.argsort(hashes, kind="stable")
    same = hashes[order[1:]] == hashes[order[:-1]]
    later = np.zeros(len(hashes), bool)
    later[order[1:]] = same
    twice = later.copy()
    twice[order[:-1][same]] = True
    return twice, later


def _covered(starts: np.ndarray, n: int) -> np.ndarray:
    """Words inside the n-grams that start where ``starts`` is true."""
    edges = np.zeros(len(starts) + n, np.int64)
    edges[:len(starts)] += starts
    edges[n:] -= starts
    return np.cumsum(edges)[:-1] > 0


def measure(text: bytes | None) -> dict[str, float]:
    """Counts and coverages of a UTF-8 text; all zero when it has no words.

    ``excess`` is the largest n-gram coverage in parts of its limit.
    """
    text = text or b""
    words = text.split()
    out = dict.fromkeys((*FIELDS, *SHARES, "excess"), 0)
    if not words:
        return out
    spaces = sum(map(text.count, (SPACE[i:i + 1] for i in range(len(SPACE)))))
    out |= {"n_words": len(words), "word_chars": len(text.decode("utf-8", "replace")) - spaces,
            "n_symbols": len(text) - len(text.translate(None, SYMBOLS))}

    seen: set[bytes] = set()
    repeated_chars = 0
    for line in text.split(b"\n"):
        if line in seen:
            out["n_dup_lines"] += 1
            repeated_chars += len(line)
        elif line.strip(SPACE):
            seen.add(line)
    out["line_coverage"] = repeated_chars / len(text)

    hashes = np.fromiter(map(hash, words), np.int64, len(words)).astype(np.uint64)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    total, grams = lengths.sum(), hashes
    for n in range(2, max(NGRAM_LIMITS) + 1):
        if len(words) < n:
            break
        grams = (grams[:-1] ^ (grams[:-1] >> np.uint64(29))) * STEP + hashes[n - 1:]
        if n != 3 and n not in NGRAM_LIMITS:
            continue
        twice, later = _repeated(grams)
        if n == 3:
            out["n_repeat_words"] = int(_covered(twice, n).sum())
        if not later.any():  # no longer n-gram can repeat either
            break
        if n in NGRAM_LIMITS:
            share = float(lengths[_covered(later, n)].sum() / total)
            out["ngram_coverage"] = max(out["ngram_coverage"], share)
            out["excess"] = max(out["excess"], share / NGRAM_LIMITS[n])
    return out


def base_failed(m: dict[str, float]) -> bool:
    return m["n_words"] < MIN_WORDS or 100 * m["n_repeat_words"] > MAX_REPEAT_PERCENT * m["n_words"]


def passes(m: dict[str, float]) -> bool:
    """The verdict on what :func:`measure` found."""
    return not base_failed(m) and m["excess"] <= 1 and m["line_coverage"] <= LINE_LIMIT


def repetition_rules(docs: DataFrame) -> DataFrame:
    """Measures and verdict of each row of ``docs`` (doc_id, text).

    ``base_failed``: under :data:`MIN_WORDS` words, or too many in repeated
    3-word windows; null and empty texts fail. ``kept``: the base holds and no
    coverage is over its limit.
    """
    schema = ", ".join(["doc_id long", *(f"{f} long" for f in FIELDS), *(f"{f} double" for f in SHARES), "base_failed boolean", "kept boolean"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            rows = [measure(t) for t in part.column("text").to_pylist()]
            columns = {"doc_id": part.column("doc_id")}
            columns |= {f: pa.array([r[f] for r in rows], pa.int64()) for f in FIELDS}
            columns |= {f: pa.array([float(r[f]) for r in rows], pa.float64()) for f in SHARES}
            columns |= {"base_failed": pa.array(map(base_failed, rows), pa.bool_()), "kept": pa.array(map(passes, rows), pa.bool_())}
            yield pa.RecordBatch.from_pydict(columns)

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary")).mapInArrow(run, schema)


def keep_unrepetitive(docs: DataFrame) -> DataFrame:
    """Rows of ``docs`` whose own text passes the rules, whatever their doc_id."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            yield part.filter(pa.array([passes(measure(t)) for t in part.column("text").cast(pa.binary()).to_pylist()], pa.bool_()))

    return docs.mapInArrow(run, docs.schema)
