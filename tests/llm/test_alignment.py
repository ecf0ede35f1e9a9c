"""Aligned tokens against plain encoding of whole texts."""

import os
from collections import Counter
from hashlib import sha256
from pathlib import Path

from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from shelfwise.llm import alignment
from tests.llm.rows import ODD_TEXTS, documents, prose

A, B = (os.path.join(os.environ["TOKENIZER_DIR"], n) for n in ("byte_bpe_50k.json", "piece_bpe_32k.model"))


def plain(texts):
    a, b = Tokenizer.from_file(A), SentencePieceProcessor(model_file=B)
    a.encode_special_tokens = True
    docs = []
    for text in texts:
        if not text or "▁" in text:
            docs.append(([], [], []))
            continue
        # the tokenizer's offsets are in characters, so byte ends come from the byte letters' number
        ids_a, ids_b = a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)
        size_a = [len(a.id_to_token(i)) for i in ids_a]
        size_b = [1 if b.is_byte(i) else len(b.id_to_piece(i).replace("▁", " ").encode()) for i in ids_b]
        ends = [[sum(s[:k + 1]) for k in range(len(s))] for s in (size_a, size_b)]
        shared = sorted(set(ends[0]) & set(ends[1]))
        groups = [([i for i, e in zip(ids_a, ends[0]) if lo < e <= hi], [i for i, e in zip(ids_b, ends[1]) if lo < e <= hi])
                  for lo, hi in zip([0, *shared], shared)]
        docs.append((ids_a, ids_b, groups))
    links = [Counter((p, q) for x, y in d[2] for p in x for q in y) for d in docs]
    counts = Counter(pair for d in links for pair in d)
    best = Counter()
    for (p, _), n in counts.items():
        best[p] = max(best[p], n)
    return [(i, len(x), len(y), len(g), sum(own.values()), sum(n for p, n in own.items() if counts[p] == best[p[0]]),
             sum(n * counts[p] for p, n in own.items()),
             sha256(";".join(f"{','.join(map(str, p))}|{','.join(map(str, q))}" for p, q in g).encode()).hexdigest() if g else "")
            for i, ((x, y, g), own) in enumerate(zip(docs, links))]


def test_equals_plain_alignment(spark, monkeypatch):
    monkeypatch.setattr(alignment, "FREQUENT", 50)
    odd = [t for t in ODD_TEXTS if t is None or len(t) < 1000]
    texts = [*odd, "The cat sat.\nOn the mat,\n\nit said 12345 things!", "\nstarts", " starts", "ends ", "a  b   c", "a \nb", "a\n b",
             "tab\there\r\nthere", "▁not given back", "A<s>b<|endoftext|> </s>", "naïve café é 日本語 🙂", "don't we'll\n\n\nx",
             "x" * 300, *(prose(i, 80) for i in range(20)), "The cat sat.", "The cat sat."]
    rows = alignment.alignment_strength(documents(spark, texts), A, B)
    found = [tuple(r) for r in rows.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups").collect()]
    assert sorted(found) == plain(texts)
    assert alignment.alignment_strength(documents(spark, texts).limit(0), A, B).count() == 0


def test_new_words_of_a_text_are_cut_in_one_call(monkeypatch):
    known = alignment.Aligner(Path(A).read_text(encoding="utf-8"), Path(B).read_bytes())
    text = "Curious herons, wading slowly; 12 of them.\nThe herons, again!"
    whole = known.align(" " + text, known.tokenizer.encode(" " + text, add_special_tokens=False).ids, known.pieces.encode(text))
    calls, encode = [], known.pieces.encode
    monkeypatch.setattr(known.pieces, "encode", lambda *args, **named: calls.append(args) or encode(*args, **named))
    for _ in range(2):
        found = known.parts(text)
        assert ";".join(filter(None, (p[0] for p in found))) == whole[0]
        assert b"".join(p[-1] for p in found) == whole[-1]
    assert len(calls) == 1
