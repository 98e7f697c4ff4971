"""Iterative graph algorithms against direct in-memory computations on small graphs."""

from __future__ import annotations

from collections import defaultdict, deque

import numpy as np
import pytest

from quotelink.operators import graph_algorithms as ga
from quotelink.plans import inputs
from tests.joined import inner_join_rows


@pytest.fixture(scope="module")
def corpus_links(spark, tiny):
    links = inputs.links(spark, tiny).select("src", "dst").cache()
    return links, [(r.src, r.dst) for r in links.collect()]


def edges_of(pairs):
    return sorted({(a, b) for a, b in pairs if a != b})


def nodes_of(pairs):
    return sorted({h for p in pairs for h in p})


def pagerank_direct(pairs, personal=None, d=0.85):
    nodes = nodes_of(pairs)
    ix = {h: i for i, h in enumerate(nodes)}
    n = len(nodes)
    out = defaultdict(list)
    for a, b in edges_of(pairs):
        out[a].append(b)
    t = np.zeros(n)
    if personal is None:
        t[:] = 1.0 / n
    else:
        members = [h for h in nodes if h in personal]
        for h in members:
            t[ix[h]] = 1.0 / len(members)
    r = t.copy()
    for _ in range(2000):
        new = (1 - d) * t
        dangling = sum(r[ix[h]] for h in nodes if not out[h])
        for a, targets in out.items():
            for b in targets:
                new[ix[b]] += d * r[ix[a]] / len(targets)
        new += d * dangling * t
        if np.abs(new - r).sum() < 1e-14:
            r = new
            break
        r = new
    return dict(zip(nodes, r))


def test_pagerank(spark, corpus_links):
    links, pairs = corpus_links
    got = {r.host: r.score for r in ga.pagerank(links).collect()}
    want = pagerank_direct(pairs)
    assert set(got) == set(want)
    assert sum(got.values()) == pytest.approx(1.0, abs=1e-6)
    for h, v in want.items():
        assert got[h] == pytest.approx(v, rel=1e-3, abs=1e-3 / len(want))


def test_personalised_pagerank(spark, corpus_links):
    links, pairs = corpus_links
    listed = sorted(nodes_of(pairs))[::3]
    personal = spark.createDataFrame([(h,) for h in listed], "host string")
    got = {r.host: r.score for r in ga.pagerank(links, personal=personal).collect()}
    want = {h: v for h, v in pagerank_direct(pairs, set(listed)).items() if v > 0}
    assert set(got) == set(want)
    for h, v in want.items():
        assert got[h] == pytest.approx(v, rel=1e-3, abs=1e-9)


def test_hits(spark, corpus_links):
    links, pairs = corpus_links
    nodes = nodes_of(pairs)
    ix = {h: i for i, h in enumerate(nodes)}
    a = np.zeros((len(nodes), len(nodes)))
    for s, t in edges_of(pairs):
        a[ix[s], ix[t]] = 1
    hub = np.ones(len(nodes))
    for _ in range(5000):
        auth = a.T @ hub
        auth /= auth.sum()
        new_hub = a @ auth
        new_hub /= new_hub.sum()
        if np.abs(new_hub - hub).max() < 1e-15:
            hub = new_hub
            break
        hub = new_hub
    got = {r.host: (r.hub, r.authority) for r in ga.hits(links).collect()}
    for h in nodes:
        assert got[h][0] == pytest.approx(hub[ix[h]], rel=1e-3, abs=1e-6)
        assert got[h][1] == pytest.approx(auth[ix[h]], rel=1e-3, abs=1e-6)


def undirected(pairs):
    adj = defaultdict(set)
    for a, b in edges_of(pairs):
        adj[a].add(b)
        adj[b].add(a)
    return adj


def test_components(spark, corpus_links):
    links, pairs = corpus_links
    adj = undirected(pairs)
    want = {}
    for h in nodes_of(pairs):
        if h in want:
            continue
        seen, todo = {h}, [h]
        while todo:
            for nb in adj[todo.pop()]:
                if nb not in seen:
                    seen.add(nb)
                    todo.append(nb)
        for m in seen:
            want[m] = (min(seen), len(seen))
    got = {r.host: (r.component, r.size) for r in ga.connected_components(links).collect()}
    assert got == want


def test_bfs_hops(spark, corpus_links):
    links, pairs = corpus_links
    out = defaultdict(set)
    for a, b in edges_of(pairs):
        out[a].add(b)
    source = max(nodes_of(pairs), key=lambda h: len(out[h]))
    dist, todo = {source: 0}, deque([source])
    while todo:
        h = todo.popleft()
        for nb in sorted(out[h]):
            if nb not in dist:
                dist[nb] = dist[h] + 1
                todo.append(nb)
    got = {r.host: r.hops for r in ga.bfs_hops(links, source).collect()}
    assert got == dist
    assert ga.bfs_hops(links, "no-such-host.example").count() == 0


def test_core_numbers(spark, corpus_links):
    links, pairs = corpus_links
    adj = {h: set(v) for h, v in undirected(pairs).items()}
    core, k = {}, 0
    degree = {h: len(v) for h, v in adj.items()}
    remaining = set(adj)
    while remaining:
        k = max(k, min(degree[h] for h in remaining))
        peel = [h for h in remaining if degree[h] <= k]
        while peel:
            h = peel.pop()
            if h not in remaining:
                continue
            remaining.discard(h)
            core[h] = k
            for nb in adj[h]:
                if nb in remaining:
                    degree[nb] -= 1
                    if degree[nb] <= k:
                        peel.append(nb)
    got = {r.host: r.core for r in ga.core_numbers(links).collect()}
    assert got == core


def test_triangles(spark, corpus_links):
    links, pairs = corpus_links
    adj = undirected(pairs)
    want = {h: (len(v), sum(1 for a in v for b in v if a < b and b in adj[a])) for h, v in adj.items()}
    got = {r.host: (r.neighbors, r.triangles) for r in ga.triangles(links).collect()}
    assert got == want
    assert sum(t for _, t in got.values()) % 3 == 0


def test_triangles_pair_no_edges_across_a_busy_host(spark):
    hubs = [f"hub{i}" for i in range(5)]
    edges = [("middle", f"leaf{i}") for i in range(100)] + [("middle", hub) for hub in hubs]
    edges += [(f"{hub}-leaf{i}", hub) for hub in hubs for i in range(110)] + [("hub0", "hub1")]
    # Links back, repeated links and links of a host to itself change nothing.
    links = edges + [("hub1", "hub0"), ("hub0", "hub1"), ("middle", "middle"), ("alone", "alone")]
    found = ga.triangles(spark.createDataFrame(links, "src string, dst string"))
    rows = {r.host: (r.neighbors, r.triangles) for r in found.collect()}
    assert {h: r for h, r in rows.items() if r[1]} == {"middle": (105, 1), "hub0": (112, 1), "hub1": (112, 1)}
    assert len(rows) == 1 + 100 + 5 + 550 and rows["leaf0"] == (1, 0)
    # Only the pairs of hubs may be joined, not each leaf of the middle with each hub.
    assert inner_join_rows(found) <= 20


def test_label_propagation_groups_within_components(spark, corpus_links):
    links, _ = corpus_links
    comps = {r.host: r.component for r in ga.connected_components(links).collect()}
    communities = ga.label_propagation(links).collect()
    assert {r.host for r in communities} == set(comps)
    members = defaultdict(set)
    for r in communities:
        members[r.community].add(r.host)
    for community, hosts in members.items():
        assert len({comps[h] for h in hosts}) == 1
        assert all(r.size == len(members[r.community]) for r in communities if r.community == community)


def test_two_hop_reach_splits_hubs(spark, monkeypatch):
    monkeypatch.setattr(ga, "HUB_PART", 3)
    edges = {(f"in{i}", "hub") for i in range(20)} | {("hub", f"out{i}") for i in range(10)} | {("out1", "in1"), ("hub", "in2")}
    out = {}
    for a, b in edges:
        out.setdefault(a, set()).add(b)
    expected = {a: (len(near), len((near | {c for b in near for c in out.get(b, ())}) - {a})) for a, near in out.items()}
    links = spark.createDataFrame(sorted(edges), "src string, dst string")
    found = {r.host: (r.one_hop, r.within_two) for r in ga.two_hop_reach(links).collect()}
    assert found == expected
