"""Iterative algorithms on the host graph: ranking, reachability and structure.

The graph has one node per host and one edge per distinct ordered pair of
different hosts. Every algorithm keeps its per-host state as a DataFrame and runs
each round as joins and aggregates. Each round's state is written as a reliable
checkpoint in the shared folder, so a lost executor costs one round, not the run,
and only scalar convergence statistics reach the Spark driver.
"""

from __future__ import annotations

import itertools

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from quotelink.functions import utc_day
from quotelink.session import cut


def graph_nodes(links: DataFrame) -> DataFrame:
    """Every host that is a source or target of a link occurrence."""
    return links.select(F.explode(F.array("src", "dst")).alias("host")).distinct()


def simple_edges(links: DataFrame) -> DataFrame:
    """Distinct directed edges ``(src, dst)`` with ``src != dst``."""
    return links.where(F.col("src") != F.col("dst")).select("src", "dst").distinct()


def undirected_simple_edges(links: DataFrame) -> DataFrame:
    """Both directions of every adjacent pair, once each."""
    e = simple_edges(links)
    return e.unionByName(e.select(F.col("dst").alias("src"), F.col("src").alias("dst"))).distinct()


class Rounds:
    """Checkpoint each round's state and observe its statistics in the same job.

    Every round is cut: a round's plan reuses the previous state several times, so
    an uncut chain of rounds would grow its plan geometrically. The statistics are
    observed metrics of the checkpoint job, so a round costs one Spark job.
    """

    def keep(self, df: DataFrame, *metrics: Column) -> tuple[DataFrame, dict]:
        observation = Observation()
        kept = cut(df.observe(observation, *metrics))
        return kept, observation.get


def host_pairs(links: DataFrame) -> DataFrame:
    """Distinct ``(src, dst)`` pairs of the link occurrences, self-pairs included, cut
    once so that edges, nodes and degrees all read one materialised table instead
    of recomputing the link extraction per branch."""
    return cut(links.select("src", "dst").distinct())


# Hosts up to which a round's join gets the state of every host by broadcast.
STATE_BROADCAST_ROWS = 2_000_000


def state_side(nodes: DataFrame):
    """How to join per-host state in every round: broadcast when the host count,
    checked once, is within the broadcast bound; otherwise a shuffle join. The
    state has one row per host, so it stays small while the edges grow."""
    small = nodes.limit(STATE_BROADCAST_ROWS + 1).count() <= STATE_BROADCAST_ROWS
    return F.broadcast if small else (lambda df: df)


class NotSettled(RuntimeError):
    """An iteration reached its limit of rounds; no unfinished result is returned."""


def _changed_rows() -> Column:
    return F.count_if("changed").alias("changed")


def pagerank(
    links: DataFrame,
    damping: float = 0.85,
    personal: DataFrame | None = None,
    tol: float = 1e-9,
    max_iter: int = 1000,
) -> DataFrame:
    """PageRank over the host graph; ``personal`` (column ``host``) makes it personalised.

    r(v) = (1 - d) t(v) + d (sum over u -> v of r(u) / outdeg(u) + t(v) D), where D is
    the rank held by hosts without outgoing edges and t is uniform over all hosts,
    or over the listed hosts when personalised. Iterates until the L1 change is
    below ``tol`` and below a ten-thousandth of an even share, so that small scores
    are as sure in a large graph. Returns ``host`` and ``score``.
    """
    pairs = host_pairs(links)
    edges = simple_edges(pairs)
    nodes = graph_nodes(pairs)
    outdeg = edges.groupBy("src").agg(F.count("*").alias("deg"))
    weighted = cut(
        edges.join(outdeg, "src").select("src", "dst", (1.0 / F.col("deg")).alias("w"))
    )
    if personal is None:
        n = nodes.count()
        if n == 0:
            return nodes.select("host", F.lit(0.0).alias("score"))
        tol = min(tol, 1e-4 / n)
        teleport = nodes.select("host", F.lit(1.0 / n).alias("t"))
    else:
        members = nodes.join(personal.select("host").distinct(), "host", "left_semi")
        m = members.count()
        if m == 0:
            return nodes.select("host", F.lit(0.0).alias("score")).where(F.lit(False))
        tol = min(tol, 1e-4 / m)
        teleport = nodes.join(members.withColumn("t", F.lit(1.0 / m)), "host", "left").select(
            "host", F.coalesce("t", F.lit(0.0)).alias("t")
        )
    state = cut(
        teleport.join(outdeg.select(F.col("src").alias("host"), F.lit(False).alias("dangling")), "host", "left")
        .select("host", "t", F.coalesce("dangling", F.lit(True)).alias("dangling"))
        .withColumn("r", F.col("t"))
    )
    dangling_mass = state.agg(F.sum(F.when(F.col("dangling"), F.col("r")))).first()[0] or 0.0
    side = state_side(nodes)
    rounds = Rounds()
    for _ in range(max_iter):
        inflow = (
            weighted.join(side(state.select(F.col("host").alias("src"), "r")), "src")
            .groupBy(F.col("dst").alias("host"))
            .agg(F.sum(F.col("r") * F.col("w")).alias("inflow"))
        )
        new = state.join(inflow, "host", "left").select(
            "host",
            "t",
            "dangling",
            (
                (1 - damping) * F.col("t")
                + damping * (F.coalesce("inflow", F.lit(0.0)) + F.col("t") * F.lit(dangling_mass))
            ).alias("r"),
            F.col("r").alias("prev"),
        )
        new, result = rounds.keep(
            new,
            F.sum(F.abs(F.col("r") - F.col("prev"))).alias("delta"),
            F.coalesce(F.sum(F.when(F.col("dangling"), F.col("r"))), F.lit(0.0)).alias("dm"),
        )
        state = new.drop("prev")
        dangling_mass = result["dm"] or 0.0
        if result["delta"] < tol:
            break
    else:
        raise NotSettled(f"PageRank still changed after {max_iter} rounds")
    scores = state.select("host", F.col("r").alias("score"))
    return scores if personal is None else scores.where(F.col("score") > 0)


def pagerank_by_day(links: DataFrame, damping: float = 0.85, tol: float = 1e-5, span: int = 8) -> DataFrame:
    """PageRank of each UTC day's own graph, all days in one run: day, host and score.

    A day's ranks are in proportion to x = 1 + d (sum over u -> v of x(u) / outdeg(u)):
    hosts without outgoing edges hand their rank to all alike, as the jump to a random
    host does, so both only scale x and scores follow by making a day sum to 1. ``span``
    rounds run between checkpoints. A day leaves the run once a round moves its x by less
    than ``tol`` in total; as x is 1 or more, every score is then right to five digits.
    """
    dated = cut(links.where("ts IS NOT NULL").select(utc_day("ts").alias("day"), "src", "dst").distinct())
    edges = dated.where("src != dst")
    degrees = edges.groupBy("day", "src").agg(F.count("*").alias("deg"))
    edges = cut(edges.join(degrees, ["day", "src"]).select("day", "src", "dst", (damping / F.col("deg")).alias("w")))
    nodes = cut(dated.select("day", F.explode(F.array("src", "dst")).alias("host")).distinct().withColumn("x", F.lit(1.0)))

    def moved(state: DataFrame) -> DataFrame:
        sent = edges.join(state.withColumnRenamed("host", "src"), ["day", "src"]).select("day", F.col("dst").alias("host"), (F.col("x") * F.col("w")).alias("x"))
        return nodes.unionByName(sent).groupBy("day", "host").agg(F.sum("x").alias("x"))

    settled, state = None, nodes
    while True:
        for _ in range(span - 1):
            state = moved(state)
        before = cut(state)
        after = cut(moved(before).join(before.withColumnRenamed("x", "old"), ["day", "host"]))
        change = after.groupBy("day").agg(F.sum(F.abs(F.col("x") - F.col("old"))).alias("change"))
        still = cut(change.where(F.col("change") >= tol).select("day"))
        done = after.join(still, "day", "left_anti").select("day", "host", "x")
        settled = done if settled is None else settled.unionByName(done)
        if still.isEmpty():
            break
        state = after.join(still, "day", "left_semi").select("day", "host", "x")
        edges, nodes = (cut(t.join(still, "day", "left_semi")) for t in (edges, nodes))
    totals = settled.groupBy("day").agg(F.sum("x").alias("total"))
    return settled.join(totals, "day").select("day", "host", (F.col("x") / F.col("total")).alias("score"))


def hits(links: DataFrame, tol: float = 1e-12, max_iter: int = 10_000) -> DataFrame:
    """Hub and authority scores, each scaled to sum 1, from hub = 1 everywhere.

    Iterates until no value changes by more than ``tol``. Hosts with no outgoing
    (incoming) edge have hub (authority) 0.
    """
    pairs = host_pairs(links)
    edges = simple_edges(pairs)
    nodes = graph_nodes(pairs)
    state = cut(
        nodes.select(
            "host", F.lit(1.0).alias("hub"), F.lit(0.0).alias("auth"), F.lit(float("inf")).alias("change")
        )
    )
    side = state_side(nodes)
    rounds = Rounds()
    for _ in range(max_iter):
        auth = edges.join(side(state.select(F.col("host").alias("src"), "hub")), "src").groupBy(
            F.col("dst").alias("host")
        ).agg(F.sum("hub").alias("a"))
        hub = edges.join(side(auth.select(F.col("host").alias("dst"), "a")), "dst").groupBy(
            F.col("src").alias("host")
        ).agg(F.sum("a").alias("h"))
        raw = state.join(auth, "host", "left").join(hub, "host", "left").select(
            "host",
            F.coalesce("h", F.lit(0.0)).alias("h"),
            F.coalesce("a", F.lit(0.0)).alias("a"),
            F.col("hub").alias("old_hub"),
            F.col("auth").alias("old_auth"),
            F.col("change").alias("old_change"),
        )
        # Totals scale this round; the previous round's change is observed on the way.
        raw, seen = rounds.keep(
            raw,
            F.sum("h").alias("total_h"),
            F.sum("a").alias("total_a"),
            F.max("old_change").alias("previous_change"),
        )
        total_h = seen["total_h"] or 1.0
        total_a = seen["total_a"] or 1.0
        hub_n = F.col("h") / F.lit(total_h)
        auth_n = F.col("a") / F.lit(total_a)
        state = raw.select(
            "host",
            hub_n.alias("hub"),
            auth_n.alias("auth"),
            F.greatest(F.abs(hub_n - F.col("old_hub")), F.abs(auth_n - F.col("old_auth"))).alias("change"),
        )
        if seen["previous_change"] is not None and seen["previous_change"] <= tol:
            break
    else:
        raise NotSettled(f"hub and authority scores still changed after {max_iter} rounds")
    return state.select("host", "hub", F.col("auth").alias("authority"))


def connected_components(links: DataFrame) -> DataFrame:
    """Per host: the smallest host of its undirected component, and the component size.

    Every round each host first takes its label's own label, then the smallest one
    among itself and its neighbours, until no label changes. The first step doubles
    the distance a label travels, so long chains need few rounds.
    """
    pairs = host_pairs(links)
    edges = cut(undirected_simple_edges(pairs))
    labels = cut(graph_nodes(pairs).select("host", F.col("host").alias("component")))
    side = state_side(labels)
    rounds = Rounds()
    while True:
        parents = labels.select(F.col("host").alias("component"), F.col("component").alias("parent"))
        ahead = labels.join(side(parents), "component").select("host", "component", "parent")
        seen = edges.join(side(ahead.select(F.col("host").alias("src"), F.col("parent").alias("component"))), "src").groupBy(
            F.col("dst").alias("host")
        ).agg(F.min("component").alias("nb"))
        least = F.least("parent", "nb")
        new = ahead.join(seen, "host", "left").select(
            "host", least.alias("component"), (least < F.col("component")).alias("changed")
        )
        new, seen_changes = rounds.keep(new, _changed_rows())
        changed = seen_changes["changed"]
        labels = new.select("host", "component")
        if changed == 0:
            break
    sizes = labels.groupBy("component").agg(F.count("*").alias("size"))
    return labels.join(sizes, "component").select("host", "component", "size")


def bfs_hops(links: DataFrame, source: str) -> DataFrame:
    """Fewest directed edges from ``source`` to each reachable host (0 for the source)."""
    pairs = host_pairs(links)
    edges = simple_edges(pairs)
    nodes = graph_nodes(pairs)
    reached = cut(nodes.where(F.col("host") == source).select("host", F.lit(0).alias("hops")))
    frontier = reached
    rounds = Rounds()
    for step in itertools.count(1):
        nxt = (
            edges.join(frontier.select(F.col("host").alias("src")), "src")
            .select(F.col("dst").alias("host"))
            .distinct()
            .join(reached, "host", "left_anti")
            .select("host", F.lit(step).alias("hops"))
        )
        nxt, found = rounds.keep(nxt, F.count(F.lit(1)).alias("n"))
        if found["n"] == 0:
            break
        reached = cut(reached.unionByName(nxt))
        frontier = nxt
    return reached


def core_numbers(links: DataFrame) -> DataFrame:
    """k-core number of every host with a neighbour, by iterated neighbour h-index.

    Starting from the degree, each round replaces a host's value with the h-index
    of its neighbours' values (the largest h with at least h neighbours at >= h);
    the values decrease to the core numbers. Neighbour values are counted per
    (host, value), so a hub's neighbourhood is aggregated, never listed.
    """
    edges = cut(undirected_simple_edges(host_pairs(links)))
    est = cut(edges.groupBy(F.col("src").alias("host")).agg(F.count("*").alias("core")))
    side = state_side(est)
    rounds = Rounds()
    by_value = Window.partitionBy("host").orderBy(F.desc("core")).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    while True:
        counts = (
            edges.join(side(est.select(F.col("host").alias("src"), "core")), "src")
            .groupBy(F.col("dst").alias("host"), "core")
            .agg(F.count("*").alias("c"))
        )
        h = counts.select(
            "host", F.least(F.col("core"), F.sum("c").over(by_value)).alias("cand")
        ).groupBy("host").agg(F.max("cand").alias("h"))
        new = est.join(h, "host").select(
            "host",
            F.least("core", "h").alias("core"),
            (F.col("h") < F.col("core")).alias("changed"),
        )
        new, seen_changes = rounds.keep(new, _changed_rows())
        changed = seen_changes["changed"]
        est = new.select("host", "core")
        if changed == 0:
            break
    return est.select("host", F.col("core").cast("bigint").alias("core"))


def label_propagation(links: DataFrame) -> DataFrame:
    """Communities by label propagation on the undirected host graph.

    A host wants the label most common among its neighbours; of equally common ones
    the smallest. Each round a different half of the hosts, chosen by hash, takes what
    it wants: two neighbours that only ever swapped labels would never settle. Ends
    when every host has the label it wants. Returns ``host``, ``community`` (a member
    host's name) and ``size``.
    """
    pairs = host_pairs(links)
    edges = cut(undirected_simple_edges(pairs))
    labels = cut(graph_nodes(pairs).select("host", F.col("host").alias("community")))
    side = state_side(labels)
    rounds = Rounds()
    for turn in itertools.count():
        votes = (
            edges.join(side(labels.select(F.col("host").alias("src"), "community")), "src")
            .groupBy(F.col("dst").alias("host"), "community")
            .agg(F.count("*").alias("c"))
        )
        best = votes.groupBy("host").agg(
            F.min_by("community", F.struct(-F.col("c"), F.col("community"))).alias("best")
        )
        its_turn = F.xxhash64("host", F.lit(turn)) % 2 == 0
        new = labels.join(best, "host", "left").select(
            "host",
            F.when(its_turn, F.coalesce("best", "community")).otherwise(F.col("community")).alias("community"),
            (F.coalesce("best", "community") != F.col("community")).alias("changed"),
        )
        new, seen_changes = rounds.keep(new, _changed_rows())
        changed = seen_changes["changed"]
        labels = new.select("host", "community")
        if changed == 0:
            break
    sizes = labels.groupBy("community").agg(F.count("*").alias("size"))
    return labels.join(sizes, "community").select("host", "community", "size")


def triangles(links: DataFrame) -> DataFrame:
    """Per host with a neighbour: its neighbours and the triangles it belongs to.

    Each edge belongs to its end of lower (degree, number), so every node owns at most
    about sqrt(2m) edges. A triangle is a pair of edges u - v and u - w of one owner
    closed by an edge v - w, found exactly once. The work is O(m^1.5) however skewed the
    degrees, and a hub, which owns few of its edges, adds few pairs.
    """
    und = cut(undirected_simple_edges(host_pairs(links)))
    degree = und.groupBy(F.col("src").alias("host")).agg(F.count("*").alias("neighbors"))
    # Pairs are many more than hosts, so they hold numbers in place of names.
    hosts = cut(degree.withColumn("id", F.monotonically_increasing_id()))
    a, b = (hosts.select(F.col("host").alias(end), F.struct("neighbors", "id").alias(name)) for end, name in (("src", "a"), ("dst", "b")))
    ranked = und.where("src < dst").join(a, "src").join(b, "dst")
    owned = cut(ranked.select(F.least("a", "b")["id"].alias("u"), F.greatest("a", "b")["id"].alias("v")))
    second = owned.select("u", F.col("v").alias("w"))
    closing = owned.select(F.least("u", "v").alias("v"), F.greatest("u", "v").alias("w"))
    found = owned.join(second, "u").where("v < w").join(closing, ["v", "w"], "left_semi")
    per_host = found.select(F.explode(F.array("u", "v", "w")).alias("id")).groupBy("id").agg(
        F.count("*").alias("triangles")
    )
    return hosts.join(per_host, "id", "left").select(
        "host", "neighbors", F.coalesce("triangles", F.lit(0)).cast("bigint").alias("triangles")
    )


# Edges, about, that a part of the two-step search holds for either step; a hub's are spread over parts.
HUB_PART = 1_000_000


def two_hop_reach(links: DataFrame) -> DataFrame:
    """Per host with an outgoing edge: hosts reached by one edge, and by one or two.

    Hosts are numbered and dealt into groups. A task finds what one group of hosts reaches
    within one other group, so pairs of hosts are counted where they are found and never
    shuffled; only edges are, once for each group at the other end.
    """
    edges = cut(simple_edges(host_pairs(links)))
    hosts = cut(graph_nodes(edges).withColumn("id", F.monotonically_increasing_id()))
    starts, ends = (hosts.select(F.col("host").alias(end), F.col("id").alias(name)) for end, name in (("src", "a"), ("dst", "b")))
    numbered = cut(edges.join(starts, "src").join(ends, "dst").select("a", "b"))
    groups = max(6, numbered.count() // HUB_PART + 1)
    each = F.explode(F.sequence(F.lit(0), F.lit(groups - 1)))

    def group(end: str) -> Column:
        return F.pmod(F.xxhash64(end), F.lit(groups)).cast("int")

    # A step from a host to itself stands for staying there, so that one edge counts as well.
    second = numbered.unionByName(hosts.select(F.col("id").alias("a"), F.col("id").alias("b")))
    into = numbered.select(group("a").alias("from"), each.alias("to"), "a", "b").groupBy("from", "to")
    out_of = second.select(each.alias("from"), group("b").alias("to"), "a", "b").groupBy("from", "to")
    found = into.cogroup(out_of).applyInArrow(reached_in_group, "id long, reached long")
    within = found.groupBy("id").agg(F.sum("reached").alias("within_two"))
    one = numbered.groupBy(F.col("a").alias("id")).agg(F.count("*").alias("one_hop"))
    return one.join(within, "id").join(hosts, "id").select("host", "one_hop", "within_two")


def reached_in_group(first: pa.Table, second: pa.Table) -> pa.Table:
    """Per start ``a`` of ``first``: the different ends ``b``, other than itself, that a step of ``second`` adds."""
    start, middle = (first[c].to_numpy() for c in ("a", "b"))
    order = np.argsort(start, kind="stable")
    start, middle = start[order], middle[order]
    via, end = (second[c].to_numpy() for c in ("a", "b"))
    order = np.argsort(via, kind="stable")
    via, (ends, end) = via[order], np.unique(end[order], return_inverse=True)
    left, right = np.searchsorted(via, middle, "left"), np.searchsorted(via, middle, "right")
    ids, begin = np.unique(start, return_index=True)
    # A start's own place among the ends is cleared; one that is no end has a spare place.
    own = np.where(np.isin(ids, ends), np.searchsorted(ends, ids), len(ends))
    counts = np.zeros(len(ids), np.int64)
    for i, (a, b) in enumerate(zip(begin, np.append(begin[1:], len(start)))):
        seen = np.zeros(len(ends) + 1, bool)
        size = right[a:b] - left[a:b]
        seen[end[np.arange(size.sum()) + np.repeat(left[a:b] - np.cumsum(size) + size, size)]] = True
        seen[own[i]] = False
        counts[i] = np.count_nonzero(seen)
    return pa.table({"id": ids, "reached": counts})
