"""Token ids, token files and packing against the tokenizers library and plain versions."""

import os
import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shelfwise.llm import packing, token_files
from shelfwise.llm.jobs import tokenizer_path
from shelfwise.llm.tokens import Encoder, read_tokenizer
from tests.llm.rows import ODD_TEXTS, documents, prose

BYTES, WORDS = "byte_bpe_50k.json", "word_bpe_49k.json"
# made-up strings with the separators, marks and letters that tokenizers treat in their own ways
TRICKY = ["a  b\n\n c\t\td ", "don't we'll I'M 'save", "x<|endoftext|>y", "ÀÉ İstanbul straße ΣΑΣ", "éa ́b", "a\xa0\xa0b",
          "1234 12.5,3", "…— x", "日本語 text", "a​b", "(hello) [w]", "A" * 300, "!!! $$$ a$$$ &&&", "\r\nab  \r\n", " x",
          " \nfoo", "a \nb", "a\n\nb c\n", "\n", "a\0b", "café a", "a|b", "can't. x", "x\n\n\ny", "ﬁ ŉ ǅ"]


def plain_ids(name):
    library = Tokenizer.from_file(tokenizer_path(name))
    return lambda text: library.encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("name", [BYTES, WORDS])
def test_ids_equal_the_library(name):
    encode, plain = Encoder(read_tokenizer(tokenizer_path(name))).encode, plain_ids(name)
    rng = random.Random(3)
    mixed = ["".join(rng.choices([*"ab é.,'!\n\t 1", "the ", " of"], k=30)) for _ in range(500)]
    for text in [*TRICKY, *ODD_TEXTS, *mixed, prose(4, 500)]:
        assert np.frombuffer(encode(text), "<u4").tolist() == plain(text), text


@pytest.mark.parametrize("n", [0, 1, 255, 256, 257, 5000])
@pytest.mark.parametrize("top", [1, 2, 300, 50257, 2**32 - 1])
def test_files_give_back_any_range(n, top):
    ids = np.random.default_rng(n).integers(0, top, n, dtype=np.uint64).astype("<u4")
    ids[::37] = top - 1
    data = token_files.pack(ids)
    assert (token_files.unpack(data) == ids).all()
    assert (token_files.unpack(data, n // 3, n // 2) == ids[n // 3:n // 2]).all()


def test_documents_come_back_in_order(spark):
    texts = [*ODD_TEXTS, *TRICKY, *(prose(i, 50 * i) for i in range(20))]
    docs = documents(spark, texts).orderBy(F.rand(1))
    files = token_files.write_token_files(docs, tokenizer_path(BYTES))
    got = sorted(token_files.read_token_files(files).collect())
    plain, start = plain_ids(BYTES), 0
    for i, row in enumerate(got):
        ids = plain(texts[i]) + [2]
        assert (row.doc_id, row.start, row.n_tokens) == (i, start, len(ids))
        assert np.frombuffer(row.ids, "<u4").tolist() == ids
        start += len(ids)
    empty = token_files.write_token_files(docs.filter(F.lit(False)), tokenizer_path(BYTES))
    assert token_files.read_token_files(empty).count() == 0


def test_cuts_cost_least():
    rng = random.Random(8)
    for _ in range(100):
        points = sorted({0, *rng.choices(range(1, 300), k=30), *range(0, 300, 8)})
        costs = [0, *rng.choices(range(30), k=len(points) - 1)]
        least = [0]
        for i in range(1, len(points)):
            least.append(min(least[j] + 32 - (points[i] - points[j]) + costs[i] for j in range(i) if points[i] - points[j] <= 32))
        cuts = packing.best_cuts(points, costs, 32, whole=True)
        paid = sum(32 - (b - a) + costs[points.index(b)] for a, b in zip(cuts, cuts[1:]))
        assert cuts[0] == 0 and cuts[-1] == points[-1] and paid == least[-1]


def test_packing_loses_no_token(spark):
    texts = [*ODD_TEXTS, *(prose(i, 40 * i) for i in range(1, 60)), prose(99, 20_000)]
    length = 1024
    pieces = packing.pack_documents(documents(spark, texts).repartition(3), tokenizer_path(WORDS), length).collect()
    plain, by_doc, by_sequence = plain_ids(WORDS), defaultdict(list), defaultdict(list)
    for p in pieces:
        assert len(p.ids) == 4 * p.length > 0
        by_doc[p.doc_id].append(p)
        by_sequence[p.sequence_id].append(p)
    for i, text in enumerate(texts):
        own = sorted(by_doc[i], key=lambda p: p.start)
        assert np.frombuffer(b"".join(p.ids for p in own), "<u4").tolist() == plain(text) + [2]
        assert [p.start for p in own] == np.cumsum([0, *(p.length for p in own)])[:-1].tolist()
        assert {p.doc_tokens for p in own} == {sum(p.length for p in own)}
    padding = tokens = 0
    for own in by_sequence.values():
        own.sort(key=lambda p: p.offset)
        n = sum(p.length for p in own)
        assert [p.offset for p in own] == np.cumsum([0, *(p.length for p in own)])[:-1].tolist() and n <= length
        padding, tokens = padding + (length - n) * bool(n & (n - 1)), tokens + n
    assert padding < 0.03 * tokens
    assert packing.pack_documents(documents(spark, ["a"]).filter(F.lit(False)), tokenizer_path(WORDS)).count() == 0
