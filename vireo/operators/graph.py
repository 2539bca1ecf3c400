"""Graph analytics on edge tables: co-occurrence graphs, components, shortest
paths, exact edge betweenness and the betweenness community sweep.

Graphs are DataFrames of undirected edges ``(src, dst)`` with ``src < dst``;
vertex ids may be integers or strings.  Every algorithm is level-synchronous:
each round is a join plus an aggregate over all vertices (or all roots) at
once, and each round's state is checkpointed to the reliable checkpoint
folder so lineage stays short and lost executors only redo one round.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vireo.operators.indexing import dense_index, prior_min, running_sum
from vireo.operators.setjoin import set_sizes, similarity_join, token_sets
from vireo.session import reliable


def cooccurrence_edges(df: DataFrame, node: str, via: str, min_shared: int = 7) -> DataFrame:
    """Link every two ``node`` values sharing at least ``min_shared`` distinct ``via`` values.

    An exact overlap join, counted block by block (see ``operators.setjoin``):
    pairs below ``min_shared`` never leave a task.
    Returns src < dst, shared.
    """
    tokens = token_sets(df, node, via)
    if min_shared > 1:
        # Nodes with fewer values have no edge.
        tokens = tokens.join(set_sizes(tokens).where(F.col("n") >= min_shared), "set_id", "left_semi")
    pairs = similarity_join(tokens, "overlap", min_shared)
    return pairs.select(F.col("set_a").alias("src"), F.col("set_b").alias("dst"),
                        F.col("overlap").cast("bigint").alias("shared"))


def adjacency(edges: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Both directions of every edge as (v, w, *extra)."""
    extra = extra or []
    fwd = edges.select(F.col("src").alias("v"), F.col("dst").alias("w"), *extra)
    back = edges.select(F.col("dst").alias("v"), F.col("src").alias("w"), *extra)
    return fwd.unionByName(back)


# Directed adjacency rows up to which the edge list is broadcast to every task
# (two ids per row: about 40 MB at the limit).  Larger graphs use shuffle joins.
BROADCAST_ADJACENCY_ROWS = 2_000_000


def _join_side(adj: DataFrame, n_rows: int) -> DataFrame:
    """The adjacency as a join side: broadcast only when its checked size is under the bound."""
    return F.broadcast(adj) if n_rows <= BROADCAST_ADJACENCY_ROWS else adj


def _integral(edges: DataFrame) -> bool:
    return isinstance(edges.schema["src"].dataType, (T.LongType, T.IntegerType, T.ShortType))


def dense_vertex_ids(edges: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Renumber vertices 0..V-1 in vertex order (order-preserving, so src < dst still holds).

    Returns the edges on the new ids (other columns kept) and the id table (vertex, vid).
    """
    ids = reliable(dense_index(edges.select(F.col("src").alias("vertex"))
                               .unionByName(edges.select(F.col("dst").alias("vertex"))), "vertex", "vid")
                   .withColumn("vid", F.col("vid").cast("bigint")))
    rest = [c for c in edges.columns if c not in ("src", "dst")]
    out = (edges.join(ids.select(F.col("vertex").alias("src"), F.col("vid").alias("s")), "src")
           .join(ids.select(F.col("vertex").alias("dst"), F.col("vid").alias("d")), "dst")
           .select(F.col("s").alias("src"), F.col("d").alias("dst"), *rest))
    return reliable(out), ids


def restore_ids(df: DataFrame, ids: DataFrame, cols: list[str]) -> DataFrame:
    """Map dense ids in ``cols`` back to the original vertex ids."""
    for c in cols:
        df = df.join(ids.select(F.col("vid").alias(c), F.col("vertex").alias(f"_{c}")), c).drop(c) \
            .withColumnRenamed(f"_{c}", c)
    return df


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every vertex with the smallest vertex of its component.

    Min-label propagation with pointer jumping: each round a vertex takes the
    least label among itself, its neighbours and its label's label.
    Returns vertex, component.  Text vertex ids are renumbered to dense
    integers in vertex order, so the smallest member is unchanged.
    """
    if not _integral(edges):
        dense, ids = dense_vertex_ids(edges.select("src", "dst"))
        return restore_ids(connected_components(dense), ids, ["vertex", "component"]).select("vertex", "component")
    adj = reliable(adjacency(edges))
    labels = reliable(adj.groupBy("v").agg(F.least(F.col("v"), F.min("w")).alias("label")))
    while True:
        from_neighbours = (adj.join(labels.select(F.col("v").alias("w"), F.col("label").alias("lw")), "w")
                           .groupBy("v").agg(F.min("lw").alias("ln")))
        jumped = labels.join(labels.select(F.col("v").alias("label"), F.col("label").alias("lj")), "label", "left")
        new = (jumped.join(from_neighbours, "v", "left")
               .select("v", F.least("label", F.coalesce("lj", "label"), F.coalesce("ln", "label")).alias("label")))
        new = reliable(new)
        changed = new.join(labels.withColumnRenamed("label", "old"), "v").where(F.col("label") != F.col("old"))
        if changed.isEmpty():
            break
        labels = new
    return new.select(F.col("v").alias("vertex"), F.col("label").alias("component"))


def _bfs(adj: DataFrame, step: DataFrame, roots: DataFrame) -> list[DataFrame]:
    cur = reliable(roots.select(F.col("v").alias("root"), F.col("v").alias("vertex"),
                                 F.lit(1.0).alias("n_paths")))
    levels = [cur]
    prev = None
    while True:
        nxt = (cur.join(step, "vertex").groupBy("root", "next").agg(F.sum("n_paths").alias("n_paths"))
               .withColumnRenamed("next", "vertex"))
        seen = cur.select("root", "vertex")
        if prev is not None:
            seen = seen.unionByName(prev.select("root", "vertex"))
        nxt = reliable(nxt.join(seen, ["root", "vertex"], "left_anti"))
        if nxt.isEmpty():
            break
        levels.append(nxt)
        prev, cur = cur, nxt
    return levels


def _prepared(edges: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Checkpointed adjacency (v, w) and its join side for frontier expansion."""
    adj = reliable(adjacency(edges))
    side = _join_side(adj, adj.count())
    return side, side.select(F.col("v").alias("vertex"), F.col("w").alias("next"))


def bfs_levels(edges: DataFrame, roots: DataFrame | None = None) -> tuple[DataFrame, list[DataFrame]]:
    """Breadth-first levels from every root at once.

    Returns the adjacency and a list whose entry d holds (root, vertex,
    n_paths) for the vertices at distance d of each root; n_paths counts the
    shortest paths (as a double).  A level is expanded through the edges and
    the vertices already seen at the two previous levels are removed, which
    in an undirected graph is every vertex closer to the root.
    """
    adj, step = _prepared(edges)
    if roots is None:
        roots = adj.select("v").distinct()
    return adj, _bfs(adj, step, roots)


def _root_credits(adj: DataFrame, step: DataFrame, roots: DataFrame) -> DataFrame:
    """Per-edge credit summed over the given roots (Brandes' accumulation, deepest level first)."""
    levels = _bfs(adj, step, roots)
    back = adj.select(F.col("v").alias("c"), F.col("w").alias("p"))
    delta = levels[-1].select("root", F.col("vertex").alias("c"), (F.lit(1.0) / F.col("n_paths")).alias("delta"))
    credits = []
    for d in range(len(levels) - 1, 0, -1):
        parents = levels[d - 1].select("root", F.col("vertex").alias("p"), F.col("n_paths").alias("sigma_p"))
        # Read by two aggregates below; released once both are checkpointed.
        links = delta.join(back, "c").join(parents, ["root", "p"]).persist()
        credit = (links.select(F.least("p", "c").alias("src"), F.greatest("p", "c").alias("dst"),
                               (F.col("sigma_p") * F.col("delta")).alias("credit"))
                  .groupBy("src", "dst").agg(F.sum("credit").alias("credit")))
        credits.append(reliable(credit))
        # Every parent gets 1/sigma plus its children's delta; parents without
        # children enter through zero rows, so one aggregate replaces a join.
        inflow = (links.select("root", "p", "sigma_p", "delta")
                  .unionByName(parents.withColumn("delta", F.lit(0.0)))
                  .groupBy("root", "p").agg(F.max("sigma_p").alias("sigma_p"), F.sum("delta").alias("acc")))
        delta = reliable(inflow.select("root", F.col("p").alias("c"),
                                       (F.lit(1.0) / F.col("sigma_p") + F.col("acc")).alias("delta")))
        links.unpersist()
    # Starts without rows, which is all there is in a graph without edges.
    total = adj.select(F.col("v").alias("src"), F.col("w").alias("dst"), F.lit(0.0).alias("credit")).where(F.lit(False))
    for c in credits:
        total = total.unionByName(c)
    return reliable(total.groupBy("src", "dst").agg(F.sum("credit").alias("credit")))


# Largest number of (root, vertex) rows one traversal may hold at a level.
# Graphs with V * V above it are traversed in batches of roots.
MAX_BFS_STATE_ROWS = 50_000_000


# Edges up to which every task gets the whole graph (two ids and two numbers per edge:
# 144 MB) and walks it from its share of the roots.
SHARED_EDGES = 6_000_000
# Numbers per vertex and root that a task holds at a time, and the most roots walked together.
WALK_CELLS, WALK_ROOTS = 4_000_000, 64
# Neighbours in a row of the adjacency, and rows that are looked up at a time.
ROW, ROWS_AT_ONCE = 16, 64


def neighbour_rows(src: np.ndarray, dst: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The neighbours of the vertices 0 to n - 1, in order, in rows of ``ROW``, filled up with n.

    Returns the vertex of each row, the rows, and the places in them of every
    edge, first as seen from ``dst``, then from ``src``.
    """
    head, tail = np.r_[dst, src], np.r_[src, dst]
    order = np.lexsort((tail, head))
    degree = np.bincount(head, minlength=n)
    rows, place = -(-degree // ROW), np.empty_like(order)
    place[order] = np.arange(head.size)
    place += ((np.cumsum(rows) - rows) * ROW - np.cumsum(degree) + degree)[head]
    near = np.full(rows.sum() * ROW, n, np.int32)
    near[place] = tail
    return np.repeat(np.arange(n), rows), near.reshape(-1, ROW), place


def neighbour_sums(values: np.ndarray, owner: np.ndarray, near: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Vertices of the given rows of neighbours, and the sums of their neighbours' ``values``."""
    kind, width = values.dtype, values.shape[1]
    sums, space, ones = np.empty((rows.size, width), kind), np.empty((ROWS_AT_ONCE, ROW, width), kind), np.ones((1, ROW), kind)
    for start in range(0, rows.size, ROWS_AT_ONCE):
        part = rows[start:start + ROWS_AT_ONCE]
        # Without a check of the places, numpy copies straight to where the values go.
        found = values.take(near[part], axis=0, out=space[:part.size], mode="clip")
        sums[start:start + ROWS_AT_ONCE] = np.matmul(ones, found)[:, 0]
    first = np.flatnonzero(np.diff(owner[rows], prepend=-1))
    total, n = sums[first], np.diff(first, append=rows.size)
    for further in range(1, n.max(initial=0)):
        more = np.flatnonzero(n > further)
        total[more] += sums[first[more] + further]
    return owner[rows[first]], total


def walk(owner: np.ndarray, near: np.ndarray, n: int, roots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distance of every vertex (row) from every root (column), -1 without a path, and number of shortest paths.

    A level only looks at vertices that some root has not reached and that have a
    neighbour on the level before.  The last row stands for no vertex.
    """
    depth, paths = np.full((n + 1, roots.size), -1, np.int32), np.zeros((n + 1, roots.size))
    at = (roots, np.arange(roots.size))
    depth[at], paths[at] = 0, 1.0
    for level in itertools.count():
        last = depth == level
        rows = np.flatnonzero((depth < 0).any(1)[owner] & last.any(1)[near].any(1))
        if not rows.size:
            return depth, paths
        heads, flow = neighbour_sums(np.where(last, paths, 0.0), owner, near, rows)
        new = (depth[heads] < 0) & (flow > 0)
        depth[heads], paths[heads] = np.where(new, level + 1, depth[heads]), np.where(new, flow, paths[heads])


# Neighbours of neighbours that are looked up at a time.
NEAR_AT_ONCE = 1 << 20
# Whole numbers below this are exact in single precision.
EXACT_SINGLE = 1 << 24


class Credits:
    """Credit of every edge in a graph of the vertices 0 to n - 1, added up over roots.

    A pair of vertices counts from both of its ends, so an edge gets half of what
    it gets from each.  Seen from the other end, the last edges of a path are the
    first ones.  For pairs at most three edges apart, the first edge therefore
    gets its whole credit at once and the last one none.
    """

    def __init__(self, src: np.ndarray, dst: np.ndarray, n: int):
        self.owner, self.rows, self.place = neighbour_rows(src, dst, n)
        self.n, self.near = n, self.rows.ravel().astype(np.int64)
        self.degree = np.bincount(np.r_[src, dst], minlength=n)
        self.first = np.searchsorted(self.owner, np.arange(n)) * ROW
        self.lists = [self.near[a:b] for a, b in zip(self.first.tolist(), (self.first + self.degree).tolist())]
        self.credit = np.zeros(self.near.size)

    def _second(self, root: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """The neighbours of a root in parts of bounded work, each with all their neighbours one after the other."""
        direct = self.lists[root]
        for part in np.split(direct, np.flatnonzero(np.diff(np.cumsum(self.degree[direct]) // NEAR_AT_ONCE)) + 1):
            yield part, np.concatenate([self.lists[v] for v in part])

    def _links(self, vertices: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """All edges of the given vertices: these, their neighbours and the places of the edges."""
        n = self.degree[vertices]
        at = np.repeat(self.first[vertices] - np.cumsum(n) + n, n) + np.arange(n.sum())
        return np.repeat(vertices, n), self.near[at], at

    def _beyond(self, depth: np.ndarray, paths: np.ndarray, last: np.ndarray, rest: np.ndarray) -> np.ndarray | None:
        """Credit for the vertices over three edges from a root; returns what each path to a vertex two edges away hands on to them."""
        steps = []
        for level in itertools.count(3):
            # The side with fewer edges is looked through.
            if self.degree[last].sum() < self.degree[rest].sum():
                parent, child, at = self._links(last)
                new = depth[child] < 0
            else:
                child, parent, at = self._links(rest)
                new = depth[parent] == level
            if not new.any():
                break
            parent, child, at = parent[new], child[new], at[new]
            np.add.at(paths, child, paths[parent])
            last = np.unique(child)
            depth[last] = level + 1
            rest = rest[depth[rest] < 0]
            steps.append((parent, child, at))
        if not steps:
            return None
        share = np.zeros(self.n)
        for parent, child, at in reversed(steps):
            # Each vertex hands its own unit and its children's on to its parents, in proportion to their paths.
            flow = paths[parent] * ((1.0 + share[child]) / paths[child])
            self.credit[at] += flow / 2
            np.add.at(share, parent, flow)
        child, parent, at = self._links(np.unique(steps[0][0]))
        up = depth[parent] == 2
        child, parent, at = child[up], parent[up], at[up]
        per_path = share[child] / paths[child]
        self.credit[at] += paths[parent] * per_path / 2
        return np.bincount(parent, per_path, self.n)

    def add(self, roots: np.ndarray) -> None:
        """Add the credit from some roots.

        Up to two edges away, only the neighbours of each root's own neighbours are
        looked at.  The third level holds most edges and is summed for all roots at once.
        """
        n, owner, rows = self.n, self.owner, self.rows
        depth, paths = np.full((roots.size, n + 1), -1, np.int32), np.zeros((roots.size, n + 1))
        for root, level, found in zip(roots, depth, paths):
            for _, second in self._second(root):
                found[:n] += np.bincount(second, minlength=n)
            found[self.lists[root]] = found[root] = 0
            level[found > 0], level[self.lists[root]], level[root] = 2, 1, 0
        unseen, two = np.ascontiguousarray(depth.T < 0), np.ascontiguousarray(paths.T, np.float32)
        unseen[n] = False
        third = np.flatnonzero(unseen.any(1)[owner] & two.any(1)[rows].any(1))
        heads, flow = neighbour_sums(two, owner, rows, third)
        if flow.max(initial=0) >= EXACT_SINGLE:
            heads, flow = neighbour_sums(np.ascontiguousarray(paths.T), owner, rows, third)
        flow = np.where(unseen[heads], flow, 0).astype(float)
        per_path = np.zeros((n + 1, roots.size))
        per_path[heads] = np.divide(1.0, flow, out=np.zeros_like(flow), where=flow > 0)
        takers, taken = neighbour_sums(per_path, owner, rows, np.flatnonzero(two.any(1)[owner] & per_path.any(1)[rows].any(1)))
        for root, level, found, three, given in zip(roots, depth[:, :n], paths[:, :n], flow.T.copy(), taken.T.copy()):
            last = heads[three > 0]
            level[last], found[last] = 3, three[three > 0]
            at_two = level == 2
            middle = np.zeros(n)
            middle[takers] = given
            middle[~at_two] = 0
            whole = middle + np.divide(1.0, found, out=np.zeros(n), where=at_two)
            middle /= 2
            rest = np.flatnonzero(level < 0)
            beyond = self._beyond(level, found, last, rest) if rest.size and last.size else None
            if beyond is not None:
                whole += beyond / 2
                middle += beyond / 2
            start = self.first[root]
            for direct, second in self._second(root):
                size = self.degree[direct]
                begin = np.cumsum(size) - size
                self.credit[start:start + direct.size] += 0.5 + np.add.reduceat(whole[second], begin)
                start += direct.size
                handed = middle[second]
                for to, a, length in zip(self.first[direct].tolist(), begin.tolist(), size.tolist()):
                    self.credit[to:to + length] += handed[a:a + length]

    def totals(self) -> np.ndarray:
        """The credit of each edge, in the order in which the edges were given."""
        return self.credit[self.place].reshape(2, -1).sum(0)


def edge_credits(src: np.ndarray, dst: np.ndarray, n: int, parts: list[np.ndarray]) -> np.ndarray:
    """Share of every edge in the betweenness from all given roots, each part of which is walked at once; all roots give the whole."""
    credits = Credits(src, dst, n)
    for roots in parts:
        credits.add(roots)
    return credits.totals()


def _shared_graph(edges: DataFrame) -> tuple[pa.Table, pa.Array, np.ndarray, np.ndarray, list[np.ndarray]]:
    """The edges, the vertices, the edges' ends as places among these, and all roots in parts to be walked at once.

    Vertices are ordered by their number of edges.  Roots that share their
    best-connected neighbour go together, as they reach most vertices alike.
    """
    held = edges.select("src", "dst").toArrow().combine_chunks()
    vertices, ends = np.unique(np.concatenate([held[c].to_numpy() for c in ("src", "dst")]), return_inverse=True)
    order = np.argsort(-np.bincount(ends), kind="stable")
    rank = np.empty_like(order)
    rank[order] = np.arange(order.size)
    src, dst = rank[ends].astype(np.int32).reshape(2, -1)
    best = np.full(order.size, order.size)
    np.minimum.at(best, np.r_[src, dst], np.r_[dst, src])
    size = min(WALK_ROOTS, max(1, WALK_CELLS // order.size))
    parts = np.split(np.argsort(best, kind="stable"), range(size, order.size, size))
    # Parts with much and with little work are mixed.
    mixed = np.random.default_rng(0).permutation(len(parts))
    return held, pa.array(vertices[order], held.schema.field("src").type), src, dst, [parts[i] for i in mixed]


# Edges whose credits are added up in one piece.
CREDIT_PIECE = 1 << 16


def _shared_betweenness(edges: DataFrame) -> DataFrame:
    """Betweenness from tasks that each hold the whole graph and take some of the roots."""
    spark, kind = edges.sparkSession, edges.schema["src"].dataType.simpleString()
    shared = _shared_graph(edges)
    graph, n_parts = spark.sparkContext.broadcast(shared), len(shared[-1])

    def credits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _, vertices, src, dst, parts = graph.value
        mine = [parts[i] for batch in batches for i in batch.column(0).to_pylist()]
        credit = edge_credits(src, dst, len(vertices), mine) if mine else np.zeros(0)
        for start in range(0, credit.size, CREDIT_PIECE):
            yield pa.RecordBatch.from_arrays([pa.array([start]), pa.array([credit[start:start + CREDIT_PIECE]])], ["start", "credit"])

    def total(pieces: pa.Table) -> pa.Table:
        start, credit = pieces["start"][0].as_py(), sum(piece.values.to_numpy() for piece in pieces["credit"])
        return graph.value[0].slice(start, credit.size).append_column("betweenness", pa.array(credit))

    tasks = min(n_parts, 2 * spark.sparkContext.defaultParallelism)
    return (spark.range(0, n_parts, 1, tasks).mapInArrow(credits, "start long, credit array<double>")
            .groupBy("start").applyInArrow(total, f"src {kind}, dst {kind}, betweenness double"))


def _shared_paths(edges: DataFrame) -> DataFrame:
    """Distances and numbers of paths from tasks that each hold the whole graph and take some of the roots."""
    spark, kind = edges.sparkSession, edges.schema["src"].dataType.simpleString()
    shared = _shared_graph(edges)
    graph, n_parts = spark.sparkContext.broadcast(shared), len(shared[-1])

    def reached(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _, vertices, src, dst, parts = graph.value
        owner, near, _ = neighbour_rows(src, dst, len(vertices))
        for roots in (parts[i] for batch in batches for i in batch.column(0).to_pylist()):
            depth, paths = walk(owner, near, len(vertices), roots)
            for column, root in enumerate(roots):
                found = np.flatnonzero(depth[:, column] > 0)
                yield pa.RecordBatch.from_arrays(
                    [vertices.take(pa.array(np.full(found.size, root))), vertices.take(pa.array(found)),
                     pa.array(depth[found, column]), pa.array(paths[found, column])], ["root", "vertex", "depth", "n_paths"])

    tasks = min(n_parts, 4 * spark.sparkContext.defaultParallelism)
    return spark.range(0, n_parts, 1, tasks).mapInArrow(reached, f"root {kind}, vertex {kind}, depth int, n_paths double")


def shortest_paths(edges: DataFrame, shared_edges: int = SHARED_EDGES) -> DataFrame:
    """Hop distance and number of shortest paths for every ordered pair of connected vertices.

    A graph of at most ``shared_edges`` edges, which are counted first, is sent to
    every task, and the roots are dealt out.  A larger one is walked level by level in joins.
    """
    edges = reliable(edges)
    if 0 < edges.count() <= shared_edges:
        return _shared_paths(edges)
    _, levels = bfs_levels(edges)
    out = None
    for d, level in enumerate(levels):
        part = level.select("root", "vertex", F.lit(d).cast("int").alias("depth"), "n_paths")
        out = part if out is None else out.unionByName(part)
    # Level 0 holds the roots themselves.
    return out.where(F.col("depth") > 0)


def edge_betweenness(edges: DataFrame, max_state_rows: int = MAX_BFS_STATE_ROWS, shared_edges: int = SHARED_EDGES) -> DataFrame:
    """Exact unnormalised edge betweenness (Brandes' accumulation over all roots).

    With sigma the shortest-path counts and delta(v) = credit(v) / sigma(v),
    a child c passes sigma(p) * delta(c) to the edge from each parent p, and
    delta(p) = 1 / sigma(p) + sum of its children's delta.  Levels are walked
    deepest first; each edge's credit is summed over all roots and halved.

    The roots are independent of each other.  A graph of at most ``shared_edges``
    edges, which are counted first, is sent to every task, and the roots are
    dealt out.  A larger one is walked level by level in joins: from all roots
    together when V * V fits ``max_state_rows``, otherwise in consecutive ranges
    of a dense root numbering, which together cover every vertex, each range's
    credits checkpointed before the next.
    Returns src, dst, betweenness.
    """
    edges = reliable(edges)
    n_edges = edges.count()
    if 0 < n_edges <= shared_edges:
        return _shared_betweenness(edges)
    if not _integral(edges):
        dense, ids = dense_vertex_ids(edges)
        return restore_ids(edge_betweenness(dense, max_state_rows, shared_edges), ids, ["src", "dst"]).select(
            "src", "dst", "betweenness")
    adj, step = _prepared(edges)
    vertices = adj.select("v").distinct()
    n_vertices = vertices.count()
    batch = max(1, max_state_rows // max(n_vertices, 1))
    if n_vertices <= batch:
        parts = [_root_credits(adj, step, vertices)]
    else:
        numbered = reliable(dense_index(vertices, "v", "rid"))
        parts = [_root_credits(adj, step, numbered.where(F.col("rid").between(lo, lo + batch - 1)).select("v"))
                 for lo in range(0, n_vertices, batch)]
    total = parts[0]
    for p in parts[1:]:
        total = total.unionByName(p)
    return total.groupBy("src", "dst").agg((F.sum("credit") / 2.0).alias("betweenness"))


# ------------------------------------------------------ community sweep ---

_START = -1.0  # threshold below every edge score: each vertex alone


# Edges among which one task looks for those that close a circle.
FOREST_EDGES = 1_000_000


def spanning_forest(scored: DataFrame, piece: int = FOREST_EDGES) -> DataFrame:
    """Drop edges (src, dst, t) that join nothing which edges of a smaller t have not joined already.

    The components of all edges up to any t stay the same.  Every task drops the
    edges that close a circle among its own, and what is left is dealt to fewer
    tasks of at most ``piece`` edges.  Once one task holds the rest, they are a
    forest of fewer edges than vertices; before that, a few times as many.
    """
    def joining(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = sorted((t, a, b) for batch in batches for a, b, t in zip(*(c.to_pylist() for c in batch.columns)))
        above: dict = {}

        def top(v):
            while (up := above.get(v, v)) != v:
                above[v] = v = above.get(up, up)
            return v

        kept = []
        for row in rows:
            a, b = top(row[1]), top(row[2])
            if a != b:
                above[max(a, b)] = min(a, b)
                kept.append(row)
        t, src, dst = zip(*kept) if kept else ((), (), ())
        yield pa.RecordBatch.from_arrays([pa.array(src, pa.int64()), pa.array(dst, pa.int64()), pa.array(t, pa.float64())], ["src", "dst", "t"])

    held, tasks = scored.select("src", "dst", "t"), None
    while True:
        needed = max(1, -(-held.count() // piece))
        if tasks is not None and needed >= tasks or tasks == 1:
            return held
        tasks = needed
        held = reliable(held.repartition(tasks).mapInArrow(joining, "src long, dst long, t double"))


def threshold_labels(scored: DataFrame) -> DataFrame:
    """Component labels at every threshold, for all thresholds at once, by rounds of joins; see :func:`component_steps`.

    ``scored`` holds edges (src, dst, t).  For threshold x the graph G_x keeps
    the edges with t <= x.  Each vertex gets a step function: rows (v, t,
    label) meaning that from threshold t on (until its next row) the smallest
    vertex of v's component is ``label``.  Labels only fall as t grows.

    Each round a vertex collects, besides its own steps, the steps of every
    neighbour w shifted to max(t_w, t_edge), and the steps of each of its
    labels (pointer jumping: if v reaches L from t and L reaches L' from t',
    v reaches L' from max(t, t')); the lower envelope of these candidates is
    its new step function.  Rounds repeat until nothing changes.
    """
    adj = reliable(adjacency(scored, ["t"]))
    steps = reliable(adj.select("v").distinct()
                      .select("v", F.lit(_START).alias("t"), F.col("v").alias("label")))
    n_old = steps.count()
    while True:
        neigh = (adj.join(steps.select(F.col("v").alias("w"), F.col("t").alias("tw"), F.col("label").alias("lw")), "w")
                 .select("v", F.greatest("t", "tw").alias("t"), F.col("lw").alias("label")))
        jump = (steps.join(steps.select(F.col("v").alias("label"), F.col("t").alias("tj"), F.col("label").alias("lj")),
                           "label")
                .select("v", F.greatest("t", "tj").alias("t"), F.col("lj").alias("label")))
        cand = (steps.unionByName(neigh).unionByName(jump)
                .groupBy("v", "t").agg(F.min("label").alias("label")))
        # The lower envelope: keep a step only if it beats every earlier step.
        # The running minimum is a parallel scan, so a hub vertex's many
        # candidate thresholds are spread over several tasks.
        envelope = (prior_min(cand, ["t"], "label", ["v"])
                    .where(F.col("prior").isNull() | (F.col("label") < F.col("prior")))
                    .select("v", "t", "label"))
        new = reliable(envelope)
        n_new = new.count()
        if n_new == n_old and new.join(steps, ["v", "t", "label"]).count() == n_new:
            return new
        steps, n_old = new, n_new


def merge_steps(rows: list[tuple], start: float) -> Iterator[tuple]:
    """Steps (vertex, t, label) of merging components along forest edges (t, a, b) in ascending order of t."""
    label = {v: v for _, a, b in rows for v in (a, b)}
    members = {v: [v] for v in label}
    yield from ((v, start, v) for v in label)
    for t, level in itertools.groupby(rows, key=lambda row: row[0]):
        moved = set()
        for _, a, b in level:
            least, other = sorted((label[a], label[b]))
            for v in members[other]:
                label[v] = least
            moved.update(members[other])
            members[least] += members.pop(other)
        yield from ((v, t, label[v]) for v in moved)


def component_steps(scored: DataFrame, forest_edges: int = FOREST_EDGES) -> DataFrame:
    """The component label of every vertex at every threshold t, as steps (v, t, label).

    Edges that join nothing new are dropped first.  If at most ``forest_edges``
    are left, one task merges components along them; a longer forest would take
    too long that way, and labels spread over all edges in rounds of joins.
    """
    forest = spanning_forest(scored, forest_edges)
    if forest.count() > forest_edges:
        return threshold_labels(scored)

    def merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = sorted((t, a, b) for batch in batches for a, b, t in zip(*(c.to_pylist() for c in batch.columns)))
        steps = merge_steps(rows, _START)
        while part := list(itertools.islice(steps, 1 << 16)):
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*part)], ["v", "t", "label"])

    return reliable(forest.repartition(1).mapInArrow(merged, "v long, t double, label long"))


def sweep_levels(scored: DataFrame, steps: DataFrame) -> DataFrame:
    """Edges, components and modularity of G_t for every distinct threshold t.

    Modularity follows the sweep's definition: degrees and edges come from
    G_t, m is the edge count of the full graph and only pairs i < j count,
    which reduces to Q_t = sum_c [e_c - (D_c^2 - S_c) / (4m)] / (2m).  Since
    every edge of G_t lies inside one component, D_c = 2 e_c and
    8 m^2 Q_t = 4 m E_t - 4 sum_c e_c^2 + sum_v deg_t(v)^2, an exact integer
    kept as ``q_num`` for tie-breaking.

    Running sums per vertex and per component label go through the parallel
    scan of ``running_sum``, so a hub vertex or a giant component is spread
    over many tasks.

    Every term is a running sum over thresholds of per-threshold changes:
    edges added, degree-square changes per vertex, vertices that stop being
    the smallest of their component, and changes of e_c^2 as edges join or
    components merge (from the step functions).
    """
    m = scored.count()
    n_vertices = steps.select("v").distinct().count()
    levels = scored.select("t").distinct()
    d_edges = scored.groupBy("t").agg(F.count(F.lit(1)).alias("d_edges"))

    ends = adjacency(scored, ["t"]).groupBy("v", "t").agg(F.count(F.lit(1)).alias("k"))
    deg = running_sum(ends, ["t"], ["k"], partition_cols=["v"], suffix="_after").withColumnRenamed("k_after", "after")
    d_deg2 = (deg.select("t", (F.col("after") * F.col("after")
                               - (F.col("after") - F.col("k")) * (F.col("after") - F.col("k"))).alias("x"))
              .groupBy("t").agg(F.sum("x").alias("d_deg2")))

    first_merge = (steps.where(F.col("t") > _START).groupBy("v").agg(F.min("t").alias("t"))
                   .groupBy("t").agg((-F.count(F.lit(1))).alias("d_comm")))

    nxt = Window.partitionBy("v").orderBy("t")
    spans = steps.withColumn("t_next", F.lead("t").over(nxt))
    e_spans = (scored.select(F.col("src").alias("v"), F.col("t").alias("te"))
               .join(spans, "v")
               .withColumn("start", F.greatest("t", "te"))
               .where(F.col("t_next").isNull() | (F.col("start") < F.col("t_next"))))
    events = (e_spans.select("label", F.col("start").alias("t"), F.lit(1).alias("d"))
              .unionByName(e_spans.where(F.col("t_next").isNotNull())
                           .select("label", F.col("t_next").alias("t"), F.lit(-1).alias("d")))
              .groupBy("label", "t").agg(F.sum("d").alias("d")))
    ecount = running_sum(events, ["t"], ["d"], partition_cols=["label"], suffix="_after") \
        .withColumnRenamed("d_after", "after")
    d_e2 = (ecount.select("t", (F.col("after") * F.col("after")
                                - (F.col("after") - F.col("d")) * (F.col("after") - F.col("d"))).alias("x"))
            .groupBy("t").agg(F.sum("x").alias("d_e2")))

    table = (levels.join(d_edges, "t", "left").join(d_deg2, "t", "left")
             .join(first_merge, "t", "left").join(d_e2, "t", "left")
             .fillna(0, ["d_edges", "d_deg2", "d_comm", "d_e2"]))
    table = running_sum(table, ["t"], ["d_edges", "d_deg2", "d_comm", "d_e2"])
    q_num = (F.lit(4 * m) * F.col("d_edges_cum") - F.lit(4) * F.col("d_e2_cum") + F.col("d_deg2_cum"))
    return table.select(
        F.col("t").alias("threshold"),
        F.col("d_edges_cum").cast("bigint").alias("n_edges"),
        (F.lit(n_vertices) + F.col("d_comm_cum")).cast("bigint").alias("n_communities"),
        (q_num / F.lit(8.0 * m * m)).alias("modularity"),
        q_num.cast("bigint").alias("q_num"))


def modularity(edges: DataFrame, members: DataFrame, m: int) -> float:
    """Score a partition with the sweep's modularity.

    ``edges`` (src, dst) is the possibly pruned graph, ``members`` (vertex,
    community) the partition and ``m`` the edge count of the original graph:
    Q = sum over communities of [e_c - (D_c^2 - S_c) / (4m)] / (2m), with e_c
    the edges inside c, D_c and S_c the sum and sum of squares of the
    members' degrees in ``edges``.  Only per-community sums reach the driver
    as one number.
    """
    deg = adjacency(edges).groupBy("v").agg(F.count(F.lit(1)).alias("deg"))
    per_vertex = (members.select(F.col("vertex").alias("v"), "community")
                  .join(deg, "v", "left").fillna(0, ["deg"]))
    sums = per_vertex.groupBy("community").agg(F.sum("deg").alias("D"), F.sum(F.col("deg") * F.col("deg")).alias("S"))
    label = members.select(F.col("vertex").alias("v"), "community")
    inside = (edges.join(label.withColumnRenamed("v", "src"), "src")
              .join(label.select(F.col("v").alias("dst"), F.col("community").alias("c2")), "dst")
              .where(F.col("community") == F.col("c2"))
              .groupBy("community").agg(F.count(F.lit(1)).alias("e")))
    per = sums.join(inside, "community", "left").fillna(0, ["e"])
    q = per.agg(F.sum((F.col("e") - (F.col("D") * F.col("D") - F.col("S")) / F.lit(4.0 * m)) / F.lit(2.0 * m))).first()[0]
    return float(q or 0.0)


def score_edges(betweenness: DataFrame, decimals: int = 9) -> DataFrame:
    """Edges with their betweenness rounded, so float noise cannot split ties."""
    return betweenness.select("src", "dst", F.round("betweenness", decimals).alias("t"))


def labels_at(steps: DataFrame, threshold: float) -> DataFrame:
    """Component label of every vertex in G_threshold. Returns vertex, community."""
    return (steps.where(F.col("t") <= F.lit(threshold))
            .groupBy("v").agg(F.min("label").alias("community"))
            .select(F.col("v").alias("vertex"), "community"))


def betweenness_communities(betweenness: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Best partition of the betweenness sweep and the per-threshold table.

    Betweenness is computed once; for every distinct score t the candidate
    partition is the components of the edges scoring <= t.  The largest
    modularity wins, the larger t on ties.  Returns (vertex, community) and
    the level table.  Text vertex ids are renumbered to dense integers in
    vertex order, so "smallest member" is unchanged.
    """
    if not _integral(betweenness):
        dense, ids = dense_vertex_ids(betweenness)
        members, levels = betweenness_communities(dense)
        return restore_ids(members, ids, ["vertex", "community"]).select("vertex", "community"), levels
    scored = reliable(score_edges(betweenness))
    steps = component_steps(scored)
    levels = reliable(sweep_levels(scored, steps))
    best = levels.agg(F.max_by("threshold", F.struct("q_num", "threshold")).alias("t")).first()["t"]
    return labels_at(steps, best), levels


def betweenness_report_lines(scores: DataFrame) -> DataFrame:
    """Lines ``(src,dst,score)`` ordered by src then dst."""
    line = F.concat(F.lit("("), F.col("src").cast("string"), F.lit(","), F.col("dst").cast("string"),
                    F.lit(","), F.col("betweenness").cast("string"), F.lit(")"))
    return scores.select("src", "dst", line.alias("line"))


def community_report_lines(members: DataFrame) -> DataFrame:
    """Lines ``[v1,v2,...]`` per community, members ascending; keyed by the smallest member."""
    g = members.groupBy("community").agg(F.sort_array(F.collect_list("vertex")).alias("m"))
    return g.select("community", F.concat(F.lit("["), F.array_join(F.transform("m", lambda x: x.cast("string")), ","),
                                          F.lit("]")).alias("line"))
