"""Families, cascades, tones, daily ranks and forecasts against plain computations.

All posts are made up for the test.
"""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from quotelink.operators.forecast import (
    forecast_links,
    forecast_phrases,
    forecast_quality,
    phrase_features,
    phrase_forecast_quality,
    train_forecast,
    train_phrase_forecast,
)
from quotelink.operators.graph_algorithms import pagerank_by_day
from quotelink.operators.quotes import host_quote_overlap, near_duplicate_quotes
from quotelink.operators.spread import family_spread, phrase_families, quote_cascades
from quotelink.operators.tone import sentiment_trend, tones_around_links
from tests.joined import inner_join_rows

DAY = 86400
LINKS = "src string, dst string, ts long"
KEYS = "post_id long, quote string, host string, ts long"
HOSTS = [f"h{i}" for i in range(12)]


def made_up_keys(rng, phrases, n=400):
    posts = [(i, rng.choice([*HOSTS, None]), rng.choice([None, rng.randrange(0, 9 * DAY), rng.randrange(0, 40)])) for i in range(n)]
    return [(i, q, h, t) for i, h, t in posts for q in rng.sample(phrases, rng.randint(1, 3))]


def made_up_links(rng, n=120, hosts=HOSTS):
    return [(rng.choice(hosts), rng.choice(hosts), rng.choice([None, rng.randrange(0, 9 * DAY)])) for _ in range(n)]


def test_families_join_chains_of_near_copies(spark):
    words = "one two three four five six seven eight nine ten".split()
    chain = [" ".join([f"new{i}" for i in range(k)] + words[k:]) for k in range(3)]
    phrases = [*chain, "one two three", "one two four", "something else is said here"]
    keys = made_up_keys(random.Random(1), phrases)
    frame = spark.createDataFrame(keys, KEYS)
    families = phrase_families(frame)
    family = {r.quote: r.family for r in families.collect()}

    near = lambda a, b: min(len(a.split()), len(b.split())) >= 4 and len({*a.split()} & {*b.split()}) >= 0.8 * len({*a.split()} | {*b.split()})
    groups = [{p} for p in phrases]
    for a in phrases:
        for b in phrases:
            if near(a, b):
                one, two = (next(g for g in groups if x in g) for x in (a, b))
                if one is not two:
                    groups.remove(two)
                    one |= two
    assert len(groups) == 4
    count = lambda q: sum(k[1] == q for k in keys)
    found = {r.quote: tuple(r)[1:] for r in family_spread(frame, families).collect()}
    assert len(found) == len(groups)
    for group in groups:
        name = min(group, key=lambda q: (-count(q), q))
        assert {family[q] for q in group} == {name}
        posts = {(i, h, t) for i, q, h, t in keys if q in group}
        days = defaultdict(int)
        for _, _, t in posts:
            if t is not None:
                days[t // DAY] += 1
        peak = min(days, key=lambda d: (-days[d], d))
        times = [t for _, _, t in posts if t is not None]
        expected = (len(group), len(posts), len({h for _, h, _ in posts} - {None}), min(times), max(times), dt.date(1970, 1, 1) + dt.timedelta(peak), days[peak])
        assert found[name] == expected


def test_cascades_follow_links_to_earlier_hosts(spark):
    rng = random.Random(2)
    keys, links = made_up_keys(rng, ["a", "b", "everyone says this"]), made_up_links(rng, 50)
    first = {}
    for _, q, h, t in keys:
        if h is not None and t is not None:
            first[q, h] = min(t, first.get((q, h), t))
    out = defaultdict(set)
    for a, b, _ in links:
        if a != b:
            out[a].add(b)
    expected = set()
    for (q, h), t in first.items():
        sources = sorted((first[q, g], g) for g in out[h] if first.get((q, g), t) < t)
        if sources:
            expected.add((q, h, t, len(sources), sources[0][1], t - sources[0][0]))
    found = quote_cascades(spark.createDataFrame(keys, KEYS), spark.createDataFrame(links, LINKS))
    assert {tuple(r) for r in found.collect()} == expected and len(expected) > 5


def test_tones_before_and_after_the_first_link(spark):
    rng = random.Random(3)
    scored = list({(t, h): (t, h, rng.randint(0, 2), rng.randint(0, 2)) for t, h in ((rng.choice([5, 6, 7, DAY, DAY + 1, 5 * DAY]), rng.choice(HOSTS[:6])) for _ in range(60))}.values())
    edges = [(a, b, rng.choice([5, 6, 9, DAY, 2 * DAY, 5 * DAY, 6 * DAY])) for a in HOSTS[:8] for b in HOSTS[:8] if a <= b]

    def tone(host, keep):
        rows = [(p, n) for t, h, p, n in scored if h == host and keep(t)]
        p, n = (sum(x) for x in zip(*rows)) if rows else (0, 0)
        return None if not rows else (p - n) / (p + n) if p + n else 0.0

    expected = {(a, b, t, tone(a, lambda x: x < t), tone(b, lambda x: x < t), tone(a, lambda x: x >= t), tone(b, lambda x: x >= t)) for a, b, t in edges if a != b}
    edges, rows = spark.createDataFrame(edges, "host_a string, host_b string, first_ts long"), spark.createDataFrame(scored, "ts long, host string, pos_hits long, neg_hits long")
    assert {tuple(r) for r in tones_around_links(edges, rows).collect()} == expected
    swapped = rows.select("ts", "host", F.col("neg_hits").alias("pos_hits"), F.col("pos_hits").alias("neg_hits"))
    minus = lambda x: None if x is None else -x
    assert {tuple(r) for r in tones_around_links(edges, swapped).collect()} == {(*r[:3], *map(minus, r[3:])) for r in expected}


def test_trend_is_the_least_squares_slope(spark):
    day = lambda i: dt.date(2008, 12, 20) + dt.timedelta(i)
    rows = [("up", day(i), 0.1 * i - 0.5) for i in (0, 3, 4, 20)] + [("flat", day(i), 0.3) for i in range(9)] + [("once", day(0), 1.0)]
    rows += [("mixed", day(i), x) for i, x in ((0, 1.0), (1, -1.0), (7, 0.0))]
    found = {r.host: (r.days, r.slope) for r in sentiment_trend(spark.createDataFrame(rows, "host string, day date, sentiment double")).collect()}
    assert found["once"] == (1, None) and found["flat"] == (9, 0.0)
    assert found["up"] == (4, pytest.approx(0.1)) and found["mixed"] == (3, pytest.approx(np.polyfit([0, 1, 7], [1, -1, 0], 1)[0]))


def test_daily_ranks_solve_each_days_equations(spark):
    rng = random.Random(4)
    links = made_up_links(rng, 150) + [("alone", "alone", 3 * DAY), ("x", "y", 20 * DAY), ("y", "x", 20 * DAY + 5), ("x", "y", 20 * DAY + 6)]
    found = {(r.day, r.host): r.score for r in pagerank_by_day(spark.createDataFrame(links, LINKS)).collect()}
    by_day = defaultdict(set)
    for a, b, t in links:
        if t is not None:
            by_day[t // DAY].add((a, b))
    expected = {}
    for d, edges in by_day.items():
        nodes = sorted({h for e in edges for h in e})
        out = {h: [b for a, b in edges if a == h != b] for h in nodes}
        move = np.array([[1 / len(out[a]) if b in out[a] else 0.0 if out[a] else 1 / len(nodes) for a in nodes] for b in nodes])
        ranks = np.linalg.solve(np.eye(len(nodes)) - 0.85 * move, np.full(len(nodes), 0.15 / len(nodes)))
        expected |= {(dt.date(1970, 1, 1) + dt.timedelta(d), h): r for h, r in zip(nodes, ranks)}
    assert found == {k: pytest.approx(r, rel=1e-4) for k, r in expected.items()}
    assert pagerank_by_day(spark.createDataFrame([], LINKS)).collect() == []


def test_forecast_prefers_shared_neighbours_and_ignores_later_links(spark, scratch):
    # Made-up hosts in three circles; links between strangers are rare.
    rng = random.Random(5)
    names = [f"n{i:02d}" for i in range(45)]
    pick = lambda a: rng.choice([b for b in names if (names.index(b) % 3 == names.index(a) % 3) == (rng.random() < 0.93)])
    links = [(a, pick(a), t) for t in range(900) for a in [rng.choice(names)]]
    frame, hosts = spark.createDataFrame(links, LINKS), spark.createDataFrame([(n,) for n in [*names, "unseen"]], "host string")
    model = train_forecast(frame, hosts, 100, 200, f"{scratch}/one")
    forecast = forecast_links(frame, hosts, 200, model)
    before = {frozenset((a, b)) for a, b, t in links if t < 200}
    scores = {(r.host_a, r.host_b): r.score for r in forecast.collect()}
    assert set(scores) == {(a, b) for a in [*names, "unseen"] for b in [*names, "unseen"] if a < b and frozenset((a, b)) not in before}
    quality = forecast_quality(forecast, frame, 200).first()
    hits = {p for p in scores if any({a, b} == set(p) for a, b, t in links if t >= 200)}
    others = [s for p, s in scores.items() if p not in hits]
    chance = np.mean([(scores[h] > s) + 0.5 * (scores[h] == s) for h in hits for s in others])
    assert (quality.pairs, quality.hits) == (len(scores), len(hits)) and quality.chance == pytest.approx(chance) and chance > 0.65
    early = frame.where("ts < 200").unionByName(spark.createDataFrame([("n00", "n01", 999), ("n02", "n03", None)], LINKS))
    again = forecast_links(early, hosts, 200, train_forecast(early, hosts, 100, 200, f"{scratch}/two"))
    assert {(r.host_a, r.host_b): r.score for r in again.collect()} == {k: pytest.approx(s, abs=1e-9) for k, s in scores.items()}
    assert train_forecast(frame, hosts, 900, 901, f"{scratch}/none") is None and forecast_links(frame, hosts, 200, None).agg(F.max("score")).first()[0] == 0


def test_phrase_forecast_prefers_lively_phrases_and_ignores_later_posts(spark, scratch):
    # Made-up phrases: every third is quoted all the time, the others fade after some days.
    rng = random.Random(9)
    keys = []
    for q in range(150):
        start, life = rng.randrange(60), 100 if q % 3 == 0 else rng.randint(1, 6)
        keys += [(f"phrase {q}", rng.choice([*HOSTS, None]), (start + rng.randrange(life)) * DAY + 5) for _ in range(rng.randint(4, 12))]
    keys += [("untimed", "h1", None), ("only later", "h1", 95 * DAY)]
    schema = "quote string, host string, ts long"
    frame, since, cutoff = spark.createDataFrame(keys, schema), 45 * DAY, 70 * DAY
    past = [k for k in keys if k[2] is not None and k[2] < cutoff]
    features = {r.quote: r for r in phrase_features(frame, cutoff).collect()}
    for quote, row in features.items():
        times = [t for q, _, t in past if q == quote]
        plain = (
            len(times), sum(cutoff - t <= 30 * DAY for t in times), sum(cutoff - t <= 7 * DAY for t in times),
            len({h for q, h, _ in past if q == quote} - {None}), (cutoff - min(times)) / DAY, (cutoff - max(times)) / DAY,
        )
        assert tuple(row)[1:] == pytest.approx(tuple(np.log1p(plain)))
    forecast = forecast_phrases(frame, cutoff, train_phrase_forecast(frame, since, cutoff, f"{scratch}/one"))
    scores = {r.quote: r.score for r in forecast.collect()}
    assert set(scores) == set(features) == {q for q, _, _ in past}
    later = {q for q, _, t in keys if t is not None and t >= cutoff}
    hits, others = [s for q, s in scores.items() if q in later], [s for q, s in scores.items() if q not in later]
    chance = np.mean([(a > b) + 0.5 * (a == b) for a in hits for b in others])
    quality = phrase_forecast_quality(forecast, frame, cutoff).first()
    assert (quality.phrases, quality.hits) == (len(scores), len(hits)) and quality.chance == pytest.approx(chance) and chance > 0.7
    changed = spark.createDataFrame([*past, ("phrase 1", "h2", cutoff), ("phrase 2", "h3", None)], schema)
    again = forecast_phrases(changed, cutoff, train_phrase_forecast(changed, since, cutoff, f"{scratch}/two"))
    assert {r.quote: r.score for r in again.collect()} == {q: pytest.approx(s, abs=1e-9) for q, s in scores.items()}
    nothing = spark.createDataFrame([], schema)
    assert train_phrase_forecast(nothing, since, cutoff, f"{scratch}/none") is None and forecast_phrases(nothing, cutoff, None).isEmpty()


@pytest.mark.parametrize(("threshold", "min_words"), [(0.8, 4), (0.5, 1), (0.6, 3)])
def test_near_duplicates_equal_all_pairs(spark, threshold, min_words):
    rng = random.Random(8)
    words = [f"w{i}" for i in range(30)]
    phrases = set()
    for _ in range(40):
        base = rng.sample(words, rng.randint(1, 14))
        for _ in range(4):
            kept = [w for w in base if rng.random() > 0.08] + rng.sample(words, rng.randint(0, 1))
            phrases.add(" ".join(kept or base))
    sets = {p: set(p.split()) for p in phrases if len(set(p.split())) >= min_words}
    expected = {(a, b) for a in sets for b in sets if a < b and len(sets[a] & sets[b]) / len(sets[a] | sets[b]) >= threshold}
    found = near_duplicate_quotes(spark.createDataFrame([(p,) for p in phrases], "quote string"), threshold, min_words)
    assert sorted((r.quote_a, r.quote_b) for r in found.collect()) == sorted(expected) and len(expected) > 20


def test_cascades_of_popular_phrases_and_of_hosts_with_many_links(spark):
    keys = [(i, "popular", f"h{i:02}", i) for i in range(20)] + [(50, "rare", "h03", 5), (51, "rare", "h19", 9), (52, "alone", "h19", 9)]
    links = [("h05", "h04", 1), ("h05", "h06", 1)] + [("h19", f"h{i:02}", None) for i in range(19)] + [("h19", f"x{i}", 1) for i in range(9)]
    found = quote_cascades(spark.createDataFrame(keys, KEYS), spark.createDataFrame(links, LINKS))
    assert {tuple(r) for r in found.collect()} == {
        ("popular", "h05", 5, 1, "h04", 1), ("popular", "h19", 19, 19, "h00", 19), ("rare", "h19", 9, 1, "h03", 4),
    }


def test_cascades_of_a_host_with_many_links_and_many_phrases(spark):
    # Made up: 40 popular phrases, all of them quoted by the hub, each by one of the hosts it links to.
    readers = [(i, f"phrase {i}", f"reader{j}", 100 + j) for i in range(40) for j in range(40)]
    keys = readers + [(i, f"phrase {i}", "hub", 50) for i in range(40)] + [(i, f"phrase {i}", f"linked{i}", 10 + i) for i in range(40)]
    links = [("hub", f"linked{i}", 1) for i in range(40)] + [("linked39", "hub", 1), ("linked0", "reader0", 1)]
    found = quote_cascades(spark.createDataFrame(keys, KEYS), spark.createDataFrame(links, LINKS))
    assert {tuple(r) for r in found.collect()} == {(f"phrase {i}", "hub", 50, 1, f"linked{i}", 40 - i) for i in range(40)}
    # Not each phrase of the hub with each of its links.
    assert inner_join_rows(found) < 40 * 40 / 4


def test_overlap_of_listed_hosts_computes_their_phrases_once(spark):
    # Made up: some posts have no host, some hosts repeat a phrase, one host is not listed.
    keys = spark.range(40).selectExpr("if(id % 6 = 5, NULL, concat('h', id % 6)) AS host", "concat('phrase ', id * id % 11) AS quote")
    listed = ["h0", "h1", "h2", "h4", "never seen"]
    sets = {h: {f"phrase {i * i % 11}" for i in range(40) if i % 6 == int(h[1])} for h in listed[:4]}
    found = host_quote_overlap(keys, spark.createDataFrame([(h,) for h in listed], "host string"))
    expected = {(a, b, len(sets[a] & sets[b]), len(sets[a] & sets[b]) / len(sets[a] | sets[b])) for a in sets for b in sets if a < b and sets[a] & sets[b]}
    assert {tuple(r) for r in found.collect()} == expected and len(expected) > 3
    assert found._jdf.queryExecution().optimizedPlan().toString().count("Range") <= 1


def test_few_phrase_pairs_do_not_shuffle_all_phrases(spark):
    phrases = ["one two three four five", "one two three four five six", "seven eight nine ten"]
    pairs = near_duplicate_quotes(spark.createDataFrame([(p,) for p in phrases], "quote string"))
    assert [(r.quote_a, r.quote_b) for r in pairs.collect()] == [(phrases[0], phrases[1])]
    assert "SortMergeJoin" not in pairs._jdf.queryExecution().toString()
