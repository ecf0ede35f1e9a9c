"""Licence notices in documents, found by likeness to templates.

Text and templates are reduced to lower-case words. A passage matches a template
by the Dice coefficient of their word bigrams, twice the shared ones over all of
both. A likeness of t needs a passage between t/(2-t) and (2-t)/t times the
template's size, so templates with too few bigrams in a text are pruned and only
passages within the bounds are measured. Of matches that overlap, the one with the
most shared bigrams less all others on both sides counts, so that neither a near
relative nor a mere part of the notice is reported.
"""

from __future__ import annotations

import re
from bisect import bisect
from collections import Counter, defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.license_texts import TEMPLATES
from shelfwise.llm.tables import slices

WORD = re.compile(r"\w+")


def lowered(text: str) -> str:
    """``text`` in lower case, letter for letter: only İ has a longer lower case, and becomes a plain i."""
    return text.replace("İ", "i").lower()


class Matcher:
    """Finds passages of a text that are like one of ``templates`` (license, text)."""

    def __init__(self, templates: list[tuple[str, str]], likeness: float) -> None:
        self.likeness, self.templates = likeness, []
        self.owners: dict[tuple[str, str], list[int]] = defaultdict(list)
        for i, (license_id, text) in enumerate(templates):
            words = WORD.findall(lowered(text))
            bigrams = Counter(zip(words, words[1:]))
            self.templates.append((license_id, bigrams, len(words) - 1))
            for pair in bigrams:
                self.owners[pair].append(i)

    def passages(self, words: list[str], at: list[int], template: int) -> Iterator[tuple[float, float, int, int, str]]:
        """(score, Dice coefficient, first and end word, license) of the passages like a template, given where its bigrams are.

        While the longest passage allowed moves along the text, a count of the
        bigrams that it shares tells the beginnings at which a match is possible.
        """
        license_id, bigrams, size = self.templates[template]
        fewest, most = (size * r for r in (self.likeness / (2 - self.likeness), (2 - self.likeness) / self.likeness))
        fewest -= 1e-9
        pairs = [(words[i], words[i + 1]) for i in at]
        seen, shared, stop = dict.fromkeys(bigrams, 0), 0, 0
        for a, first in enumerate(at):
            while stop < len(at) and at[stop] - first + 1 <= most:
                seen[pairs[stop]] += 1
                shared += seen[pairs[stop]] <= bigrams[pairs[stop]]
                stop += 1
            if shared >= fewest:
                left, common = dict(bigrams), 0
                for b in range(a, stop):
                    if left[pairs[b]]:
                        left[pairs[b]] -= 1
                        common += 1
                    length = at[b] - first + 1
                    dice = 2 * common / (length + size)
                    if length >= fewest and dice >= self.likeness:
                        yield 3 * common - length - size, dice, first, at[b] + 2, license_id
            shared -= seen[pairs[a]] <= bigrams[pairs[a]]
            seen[pairs[a]] -= 1

    def find(self, text: str) -> list[tuple[str, float, int, int]]:
        """(license, Dice coefficient, first and end character) of each match; the best ones where they overlap."""
        low = lowered(text)
        words = WORD.findall(low)
        owners, places = self.owners, defaultdict(list)
        for i in [i for i, pair in enumerate(zip(words, words[1:])) if pair in owners]:
            for template in owners[words[i], words[i + 1]]:
                places[template].append(i)
        found = []
        for template, at in places.items():
            if len(at) >= self.templates[template][2] * self.likeness / (2 - self.likeness) - 1e-9:
                found += self.passages(words, at, template)
        if not found:
            return []
        spans = [m.span() for m in WORD.finditer(low)]
        best: list[tuple[int, int, str, float]] = []  # in order of place, so only the neighbours can overlap
        for _, dice, first, end, license_id in sorted(found, key=lambda m: (-m[0], -m[1], *m[2:])):
            i = bisect(best, (first, end))
            if (i == 0 or best[i - 1][1] <= first) and (i == len(best) or end <= best[i][0]):
                best.insert(i, (first, end, license_id, dice))
        return [(license_id, dice, spans[first][0], spans[end - 1][1]) for first, end, license_id, dice in best]


def scan_licenses(docs: DataFrame, templates: list[tuple[str, str]] = TEMPLATES, likeness: float = 0.8) -> DataFrame:
    """One row per licence notice: ``doc_id``, ``license``, ``dice``, ``start`` and ``stop`` (characters), ``notice``.

    Null and empty texts have none. Repeated rows are scanned one by one.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher = Matcher(templates, likeness)
        for part in slices(batches, "text"):
            rows = [(doc_id, *match, text[match[2]:match[3]])
                    for doc_id, text in zip(part.column("doc_id").to_pylist(), part.column("text").to_pylist()) if text
                    for match in matcher.find(text)]
            kinds = [pa.int64(), pa.string(), pa.float64(), pa.int64(), pa.int64(), pa.string()]
            yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], kind) for i, kind in enumerate(kinds)],
                                             names=["doc_id", "license", "dice", "start", "stop", "notice"])

    return (docs.select(F.col("doc_id").cast("long"), "text")
            .mapInArrow(run, "doc_id long, license string, dice double, start long, stop long, notice string"))
