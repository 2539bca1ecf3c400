"""Graph operators: worked sweep example, and random graphs against plain-Python versions."""

from __future__ import annotations

import collections
import itertools
import random

import numpy as np
import pytest

from vireo.operators import graph

EXAMPLE = [(1, 2), (1, 3), (2, 3), (2, 4), (4, 5), (4, 6), (4, 7), (5, 6), (6, 7)]
EXAMPLE_B = {(1, 2): 5, (1, 3): 1, (2, 3): 5, (2, 4): 12, (4, 5): 4.5, (4, 6): 4, (4, 7): 4.5, (5, 6): 1.5,
             (6, 7): 1.5}


def _edges(spark, edges, t="long"):
    return spark.createDataFrame(edges, f"src {t}, dst {t}")


def brandes(edges):
    adj = collections.defaultdict(set)
    for a, b in edges:
        adj[a].add(b)
        adj[b].add(a)
    bet = collections.defaultdict(float)
    paths = {}
    for s in adj:
        sigma = {s: 1.0}
        dist = {s: 0}
        order = [s]
        q = collections.deque([s])
        while q:
            v = q.popleft()
            for w in adj[v]:
                if w not in dist:
                    dist[w] = dist[v] + 1
                    sigma[w] = 0.0
                    q.append(w)
                    order.append(w)
                if dist[w] == dist[v] + 1:
                    sigma[w] += sigma[v]
        for v in dist:
            if v != s:
                paths[(s, v)] = (dist[v], sigma[v])
        delta = {v: 0.0 for v in dist}
        for w in reversed(order):
            for v in adj[w]:
                if dist.get(v) == dist[w] - 1:
                    c = sigma[v] / sigma[w] * (1 + delta[w])
                    bet[(min(v, w), max(v, w))] += c
                    delta[v] += c
    return {k: v / 2 for k, v in bet.items()}, paths


def components(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = collections.defaultdict(list)
    for v in list(parent):
        groups[find(v)].append(v)
    return {v: min(g) for g in groups.values() for v in g}


def sweep(edges, scores):
    m = len(edges)
    vertices = sorted({v for e in edges for v in e})
    out = {}
    for t in sorted(set(scores.values())):
        kept = [e for e in edges if scores[e] <= t]
        comp = components(kept)
        label = {v: comp.get(v, v) for v in vertices}
        deg = collections.Counter(v for e in kept for v in e)
        q = 0.0
        for c in set(label.values()):
            members = [v for v in vertices if label[v] == c]
            e_in = sum(1 for a, b in kept if label[a] == c)
            D = sum(deg[v] for v in members)
            S = sum(deg[v] ** 2 for v in members)
            q += (e_in - (D * D - S) / (4 * m)) / (2 * m)
        out[t] = (len(kept), len(set(label.values())), q, label)
    return out


def random_graph(seed, n=24, p=0.15):
    rnd = random.Random(seed)
    return [(a, b) for a, b in itertools.combinations(range(1, n + 1), 2) if rnd.random() < p]


def test_worked_example(spark):
    e = _edges(spark, EXAMPLE)
    got = {(r.src, r.dst): r.betweenness for r in graph.edge_betweenness(e).collect()}
    assert got == pytest.approx(EXAMPLE_B)
    members, levels = graph.betweenness_communities(graph.edge_betweenness(e))
    q = {r.threshold: r.q_num for r in levels.collect()}
    assert q == {12.0: 50, 5.0: 190, 4.5: 140, 4.0: 118, 1.5: 96, 1.0: 34}
    labels = {r.vertex: r.community for r in members.collect()}
    assert labels == {1: 1, 2: 1, 3: 1, 4: 4, 5: 4, 6: 4, 7: 4}


@pytest.mark.parametrize("seed,shared", [(1, 1000), (2, 1000), (2, 0)])
def test_random_graph_against_plain_python(spark, seed, shared):
    edges = random_graph(seed)
    bet, paths = brandes(edges)
    e = _edges(spark, edges)
    # With shared=0 the graph counts as too large for one task.
    got = {(r.src, r.dst): r.betweenness for r in graph.edge_betweenness(e, shared_edges=shared).collect()}
    assert got == pytest.approx(bet)
    sp = {(r.root, r.vertex): (r.depth, r.n_paths) for r in graph.shortest_paths(e).collect()}
    assert sp == paths
    # Law: total betweenness equals the sum of distances over unordered connected pairs.
    assert sum(got.values()) == pytest.approx(sum(d for d, _ in paths.values()) / 2)
    cc = {r.vertex: r.component for r in graph.connected_components(e).collect()}
    assert cc == components(edges)


def test_sweep_levels_against_plain_python(spark):
    edges = random_graph(4, n=18, p=0.2)
    e = _edges(spark, edges)
    b = graph.edge_betweenness(e)
    scores = {(r.src, r.dst): round(r.betweenness, 9) for r in b.collect()}
    want = sweep(edges, scores)
    members, levels = graph.betweenness_communities(b)
    got = {r.threshold: (r.n_edges, r.n_communities, r.modularity) for r in levels.collect()}
    assert got.keys() == want.keys()
    for t, (ne, nc, q, _) in want.items():
        assert got[t][:2] == (ne, nc) and got[t][2] == pytest.approx(q)
    best_t = max(want, key=lambda t: (round(want[t][2], 12), t))
    assert {r.vertex: r.community for r in members.collect()} == want[best_t][3]


def test_component_steps_agree_with_label_rounds(spark):
    rnd = random.Random(9)
    edges = [(a, b, float(rnd.randint(1, 6))) for a, b in random_graph(9, n=40, p=0.08)]
    scored = spark.createDataFrame(edges, "src long, dst long, t double").repartition(4)
    forest = graph.spanning_forest(scored).collect()
    labels = components([e[:2] for e in edges])
    assert len(forest) == len(labels) - len(set(labels.values()))
    in_one_task, in_rounds = graph.component_steps(scored), graph.component_steps(scored, forest_edges=5)
    assert sorted(map(tuple, in_one_task.collect())) == sorted(map(tuple, in_rounds.collect()))


def test_betweenness_of_text_vertices(spark):
    edges = [(f"v{a}", f"v{b}") for a, b in random_graph(3, n=9, p=0.4)]
    edges = [(min(e), max(e)) for e in edges]
    expected = brandes(edges)[0]
    for shared in (1000, 0):
        got = graph.edge_betweenness(_edges(spark, edges, "string"), shared_edges=shared).collect()
        assert {(r.src, r.dst): r.betweenness for r in got} == pytest.approx(expected)


def test_string_vertices(spark):
    e = _edges(spark, [("b", "c"), ("a", "b"), ("x", "y")], "string")
    cc = {r.vertex: r.component for r in graph.connected_components(e).collect()}
    assert cc == {"a": "a", "b": "a", "c": "a", "x": "x", "y": "x"}


def test_cooccurrence_edges_count_distinct_shared_items(spark):
    rows = [(1, i) for i in range(8)] + [(2, i) for i in range(7)] + [(2, 0)] + [(3, i) for i in range(6)]
    df = spark.createDataFrame(rows, "user_id long, item_id long")
    got = sorted(tuple(r) for r in graph.cooccurrence_edges(df, "user_id", "item_id", 7).collect())
    assert got == [(1, 2, 7)]


def test_reports(spark):
    e = _edges(spark, EXAMPLE)
    lines = [r.line for r in graph.betweenness_report_lines(graph.edge_betweenness(e)).orderBy("src", "dst").collect()]
    assert lines[0] == "(1,2,5.0)" and lines[3] == "(2,4,12.0)"
    members = spark.createDataFrame([(3, 1), (1, 1), (4, 4)], "vertex long, community long")
    rep = [r.line for r in graph.community_report_lines(members).orderBy("community").collect()]
    assert rep == ["[1,3]", "[4]"]


def test_betweenness_in_root_batches_equals_all_roots(spark):
    edges = random_graph(6, n=20, p=0.2)
    e = _edges(spark, edges)
    whole = {(r.src, r.dst): r.betweenness for r in graph.edge_betweenness(e).collect()}
    # A state bound of 60 rows forces batches of 3 roots over 20 vertices.
    batched = {(r.src, r.dst): r.betweenness for r in graph.edge_betweenness(e, max_state_rows=60, shared_edges=0).collect()}
    assert batched == pytest.approx(whole)
    assert whole == pytest.approx(brandes(edges)[0])


def test_modularity_of_a_given_partition(spark):
    pruned = _edges(spark, [e for e, b in EXAMPLE_B.items() if b <= 5])
    members = spark.createDataFrame([(v, 1 if v <= 3 else 4) for v in range(1, 8)], "vertex long, community long")
    assert graph.modularity(pruned, members, 9) * 648 == pytest.approx(190)


@pytest.mark.parametrize("kind", ["long", "string"])
def test_graph_without_edges_gives_empty_results(spark, kind):
    edges = spark.createDataFrame([], f"src {kind}, dst {kind}, shared long")
    scores = graph.edge_betweenness(edges)
    assert scores.columns == ["src", "dst", "betweenness"] and scores.count() == 0
    members, levels = graph.betweenness_communities(scores)
    assert members.count() == 0 and levels.count() == 0
    if kind == "long":
        assert graph.shortest_paths(edges).count() == 0


def test_hubs_and_separate_parts_of_a_graph(spark):
    # Hubs fill several rows of neighbours, and the last part is out of reach for most roots.
    edges = sorted({*random_graph(5, 90, 0.03), *((v, 200) for v in range(1, 60)), *((v, 201) for v in range(30, 91)), (300, 301), (301, 302)})
    bet, paths = brandes(edges)
    e = _edges(spark, edges)
    assert {(r.src, r.dst): r.betweenness for r in graph.edge_betweenness(e).collect()} == pytest.approx(bet)
    for shared in (1000, 0):
        found = graph.shortest_paths(e, shared).collect()
        assert len(found) == len(paths) and all(paths[r.root, r.vertex] == (r.depth, r.n_paths) for r in found)


def test_shortest_paths_of_a_graph_that_tasks_can_hold_need_no_joins(spark):
    plan = graph.shortest_paths(_edges(spark, EXAMPLE))._jdf.queryExecution().optimizedPlan().toString()
    assert "MapInArrow" in plan and "Join" not in plan and "Union" not in plan


def credits(edges):
    vertices, ends = np.unique(np.array(edges).T, return_inverse=True)
    src, dst = ends.reshape(2, -1)
    found = graph.edge_credits(src, dst, vertices.size, np.array_split(np.arange(vertices.size), 3))
    return dict(zip(edges, found))


@pytest.mark.parametrize("exact,at_once", [(1 << 24, 1 << 20), (1, 2)])
def test_credits_of_near_and_distant_vertices(monkeypatch, exact, at_once):
    monkeypatch.setattr(graph, "EXACT_SINGLE", exact)
    monkeypatch.setattr(graph, "NEAR_AT_ONCE", at_once)
    # Random parts, two of them linked by a long chain, and a ring.
    far = [(a + 100, b + 100) for a, b in random_graph(12, 30, 0.1)]
    edges = sorted({*random_graph(11, 40, 0.06), *far, (1, 50), *((v, v + 1) for v in range(50, 59)), (59, 101),
                    *((v, v + 1) for v in range(200, 211)), (200, 211)})
    assert credits(edges) == pytest.approx(brandes(edges)[0])


def test_vertices_two_edges_apart_need_no_search_of_the_whole_graph(monkeypatch):
    edges = [(0, v) for v in range(1, 60)] + [(v, v + 1) for v in range(1, 59)]
    looked_up, sums = [], graph.neighbour_sums
    monkeypatch.setattr(graph, "neighbour_sums", lambda *a: looked_up.append(a[3].size) or sums(*a))
    assert credits(edges) == pytest.approx(brandes(edges)[0])
    assert sum(looked_up) == 0
