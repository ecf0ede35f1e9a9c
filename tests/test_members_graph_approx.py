"""Duplicate members, co-borrowing components and approximate statistics against exact versions."""

import datetime as dt
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from shelfwise.functions.text import normalize_key_text
from shelfwise.operators import graph, members
from shelfwise.sources.tables import Tables


def test_normalisation_laws():
    assert normalize_key_text("  José  DÍAZ ") == normalize_key_text("josé díaz")
    assert normalize_key_text(None) is None


def test_duplicate_members_small(spark):
    # made-up registrations: the same person in composed and decomposed form, in caps and padded
    rows = [("C2", "José Díaz", "1 Elm St", dt.date(2020, 1, 1)),
            ("C1", "  JOSÉ  DÍAZ ", "1 elm  st", None),
            ("C3", "Ann", None, None), ("C4", "Ann", None, None), ("C5", "Bo", "x", None)]
    df = spark.createDataFrame(rows, "member_id string, member_name string, member_address string, reg_date date")
    got = {r.member_id: (r.group_key, r.group_size) for r in members.duplicate_member_candidates(df).collect()}
    assert got == {"C1": ("C1", 2), "C2": ("C1", 2)}


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_duplicate_members_match_brute_force(spark, data_dir, sf):
    t = Tables(spark, f"{data_dir}/{sf}")
    rows = t["members"].collect()
    groups = defaultdict(list)
    for r in rows:
        n, a = normalize_key_text(r.member_name), normalize_key_text(r.member_address)
        if n is not None and a is not None:
            groups[(n, a)].append(r.member_id)
    expected = {m: (min(g), len(g)) for g in groups.values() if len(g) > 1 for m in g}
    got = {r.member_id: (r.group_key, r.group_size) for r in members.duplicate_member_candidates(t["members"]).collect()}
    assert got == expected


def _union_find_groups(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_member = defaultdict(list)
    for m, i in edges:
        by_member[m].append(i)
        find(i)
    for isbns in by_member.values():
        for other in isbns[1:]:
            ra, rb = find(isbns[0]), find(other)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    comp = defaultdict(list)
    for i in parent:
        comp[find(i)].append(i)
    return {i: (min(c), len(c)) for c in comp.values() for i in c}


def test_components_small(spark):
    # made-up loans: two chains joined through member m2, and a separate pair
    edges = spark.createDataFrame([("m1", "b3"), ("m1", "b2"), ("m2", "b2"), ("m2", "b5"), ("m3", "b9"),
                                   ("m3", "b7"), ("m4", "b8")], "member string, isbn string")
    got = {r.isbn: (r.group_id, r.group_size) for r in graph.connected_copies(edges).collect()}
    assert got == _union_find_groups([tuple(r) for r in edges.collect()])
    assert got["b5"] == ("b2", 3) and got["b8"] == ("b8", 1)


def test_long_chain_is_one_component(spark):
    # a chain whose labels fall slowly when passed link by link: 1, 200, 199, ..., 2
    chain = [1, *range(200, 1, -1)]
    links = spark.createDataFrame([*zip(chain, chain[1:]), (300, 300), (300, None), (401, 400)], "a long, b long")
    got = {r.node: r.component for r in graph.connected_components(links).collect()}
    assert got == {**{n: 1 for n in chain}, 400: 400, 401: 400}


def test_copies_are_linked_by_number(spark, monkeypatch):
    linked = []
    components = graph.connected_components
    monkeypatch.setattr(graph, "connected_components", lambda links: (linked.append(links.dtypes), components(links))[1])
    graph.connected_copies(spark.createDataFrame([("m1", "b3"), ("m1", "b2")], "member string, isbn string"))
    assert [kind for _, kind in linked[0]] == ["bigint", "bigint"]


def test_numbers_are_drawn_again_when_two_values_share_one(spark, monkeypatch):
    draws = []
    real = F.xxhash64
    monkeypatch.setattr(F, "xxhash64", lambda *cols: (draws.append(cols), F.lit(1) if len(draws) == 1 else real(*cols))[1])
    found, seed = graph.numbered(spark.createDataFrame([("b1",), ("b2",), ("b2",)], "isbn string"))
    assert seed == 43 and len({r.number for r in found.collect()}) == found.count() == 2


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_co_borrowing_groups_match_union_find(spark, data_dir, sf):
    t = Tables(spark, f"{data_dir}/{sf}")
    edges = graph.co_borrowing_edges(t["issued_status"], t["books"])
    expected = _union_find_groups([tuple(r) for r in edges.collect()])
    got = {r.isbn: (r.group_id, r.group_size) for r in graph.co_borrowing_groups(t["issued_status"], t["books"]).collect()}
    assert got == expected
