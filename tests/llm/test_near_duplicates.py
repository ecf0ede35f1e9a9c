"""SimHash groups against comparing every pair."""

import random

import xxhash
from pyspark.sql import functions as F

from shelfwise.llm import simhash
from tests.llm.rows import ODD_TEXTS, documents, prose


def plain_fingerprint(text, n=3):
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    shingles = [b" ".join(words[i:i + n]) for i in range(max(1, len(words) - n + 1))]
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(prints, radius=2):
    group = {i: i for i in prints}
    for a in sorted(prints):
        for b in prints:
            if group[a] != group[b] and (prints[a] ^ prints[b]).bit_count() <= radius:
                low, high = sorted((group[a], group[b]))
                group = {k: low if v == high else v for k, v in group.items()}
    return group


def test_groups_match_all_pairs(spark):
    long = prose(1, 900)
    texts = [*ODD_TEXTS, long, long + " end", long.replace("ka", "KA"), prose(2, 60), long, prose(3, 300)]
    texts += [" ".join(long.split()[:k]) for k in range(880, 900, 4)]
    got = {r.doc_id: (r.fp % 2**64, r.component_id) for r in simhash.near_duplicate_groups(documents(spark, texts)).collect()}
    prints = {i: plain_fingerprint(t) for i, t in enumerate(texts)}
    groups = plain_groups(prints)
    assert got == {i: (prints[i], groups[i]) for i in prints}
    assert len(set(groups.values())) < len(texts) - 8


def test_crowded_shards_lose_no_link(spark):
    rng = random.Random(5)
    centres = [rng.getrandbits(64) for _ in range(6)]
    prints = list({c ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 5))) for c in centres for _ in range(60)})
    rows = spark.createDataFrame([(i, simhash._signed(p)) for i, p in enumerate(prints)], "id long, fp long")
    expected = plain_groups(dict(enumerate(prints)))
    for limit in (1, 8, 2000):  # the smaller, the more shards are cut again
        links = simhash.fingerprint_links(rows, radius=2, shard_limit=limit)
        got = {r.node: r.component for r in simhash.connected_components(links).collect()}
        assert {i: got.get(i, i) for i in expected} == expected


def test_one_document_of_each_group_stays(spark):
    docs = documents(spark, [prose(1, 300), prose(2, 300), prose(1, 300), None, ""])
    kept = simhash.keep_one_per_group(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [0, 1, 3]
    assert simhash.keep_one_per_group(docs.filter(F.lit(False))).count() == 0
    repeated = docs.filter("doc_id < 2").unionByName(docs.filter("doc_id < 2"))
    assert sorted(r.doc_id for r in simhash.keep_one_per_group(repeated).collect()) == [0, 1]
    assert simhash.keep_one_per_group(repeated.withColumn("doc_id", F.lit(None).cast("long"))).count() == 2
