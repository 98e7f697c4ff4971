"""DuckDB DuckDB SQL: an independent statement of what each query returns.

Every constant is one self-contained SELECT over views named after the corpus
tables (``web_posts``, ``post_lines``, ``quote_sentences``, ``allow_hosts``,
``word_lists``). The shared rules (hosts under java.net.URI syntax, times, quote
keys, tokens) are written once below as SQL templates and inlined, so each
statement runs on a bare connection. The test suite compares every query with
its statement; the SQL is a specification, not an execution path.
"""

from __future__ import annotations

# Characters U+0000..U+0020 at both ends of a value.
_TRIM = r"regexp_replace({x}, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')"

# URI character rules (java.net.URI): unreserved, reserved and escaped ASCII, other
# non-ASCII except controls and spaces; at most one '#'.
_URIC = r"""(?:[A-Za-z0-9\-_.!~*''();/?:@&=+$,\[\]]|%[0-9A-Fa-f]{2}|[^\x00-\x7F])*"""
_LEGAL = (
    "(regexp_full_match({t}, '" + _URIC + "(?:#" + _URIC + ")?') "
    r"AND NOT regexp_matches({t}, '[\x{80}-\x{9F}\p{Z}]'))"
)
_AUTHORITY = (
    r"CASE WHEN regexp_matches({t}, '^(?:[A-Za-z][A-Za-z0-9+.\-]*:)?//') "
    r"THEN regexp_extract({t}, '^(?:[A-Za-z][A-Za-z0-9+.\-]*:)?//([^/?#]*)', 1) END"
)
_SERVER = (
    r"regexp_extract({a}, '^(?:(?:[A-Za-z0-9\-_.!~*''();:&=+$,]|%[0-9A-Fa-f]{{2}}|[^\x00-\x7F])*@)?"
    r"((?:(?:25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])\.){{3}}(?:25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])"
    r"|(?:[A-Za-z0-9](?:[A-Za-z0-9-]*[A-Za-z0-9])?\.)+[A-Za-z](?:[A-Za-z0-9-]*[A-Za-z0-9])?\.?"
    r"|[A-Za-z0-9](?:[A-Za-z0-9-]*[A-Za-z0-9])?\.?"
    r"|\[[0-9A-Fa-f:.]+\])(?::[0-9]*)?$', 1)"
)


def trim_ctl(x: str) -> str:
    return _TRIM.format(x=x)


def url_legal(u: str) -> str:
    return _LEGAL.replace("{t}", trim_ctl(u))


def raw_host(u: str) -> str:
    """Host as java.net.URI reports it (NULL for illegal or hostless URLs)."""
    t = trim_ctl(u)
    authority = _AUTHORITY.replace("{t}", t)
    server = _SERVER.replace("{a}", f"({authority})").replace("{{", "{").replace("}}", "}")
    return f"(CASE WHEN {url_legal(u)} THEN nullif({server}, '') END)"


def host(u: str) -> str:
    return rf"nullif(regexp_replace({raw_host(u)}, '^www\.', ''), '')"


_TIME_OK = r"regexp_full_match({v}, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}} [0-9]{{1,2}}:[0-9]{{1,2}}:[0-9]{{1,2}}')"


def time_parses(t: str) -> str:
    v = trim_ctl(t)
    return f"coalesce({_TIME_OK.format(v=v)} AND try_strptime({v}, '%Y-%m-%d %H:%M:%S') IS NOT NULL, false)"


def ts(t: str) -> str:
    v = trim_ctl(t)
    secs = f"epoch(try_strptime({v}, '%Y-%m-%d %H:%M:%S'))::BIGINT"
    return f"(CASE WHEN {_TIME_OK.format(v=v)} AND {secs} >= 0 THEN {secs} END)"


def quote_key(q: str) -> str:
    return rf"nullif(trim(regexp_replace(lower({q}), '[\x00-\x20\p{{Z}}]+', ' ', 'g'), ' '), '')"


def day(x: str) -> str:
    return f"(DATE '1970-01-01' + CAST(floor({x} / 86400) AS INTEGER))"


POSTS = f"""posts AS (
    SELECT post_id, url, time, quotes, links, crawl_ts,
           {host('url')} AS host, {ts('time')} AS ts
    FROM (SELECT DISTINCT ON (post_id) * FROM web_posts))"""

LINKS = f"""links AS (
    SELECT post_id, pos, src, dst, ts FROM (
        SELECT post_id, pos::INTEGER AS pos, host AS src, {host('links[pos + 1]')} AS dst, ts
        FROM (SELECT post_id, host, ts, links, unnest(range(len(links))) AS pos
              FROM posts WHERE host IS NOT NULL AND links IS NOT NULL))
    WHERE dst IS NOT NULL)"""

HOSTS = """hosts AS (
    SELECT DISTINCT split_part(line, chr(9), 1) AS host FROM allow_hosts
    WHERE split_part(line, chr(9), 1) <> '')"""

LEXICON = """lexicon AS (
    SELECT word, max(CASE WHEN list = 'positive' THEN 1 ELSE 0 END)::INTEGER AS pos,
           max(CASE WHEN list = 'negative' THEN 1 ELSE 0 END)::INTEGER AS neg
    FROM word_lists WHERE word <> '' GROUP BY word)"""

DEGREES = """degrees AS (
    SELECT host, sum(o)::BIGINT AS out_degree, sum(i)::BIGINT AS in_degree,
           (sum(o) + sum(i))::BIGINT AS degree
    FROM (SELECT src AS host, 1 AS o, 0 AS i FROM links
          UNION ALL SELECT dst, 0, 1 FROM links) GROUP BY host)"""

KEYS = f"""keys AS (
    SELECT DISTINCT post_id, host, ts, quote FROM (
        SELECT post_id, host, ts, {quote_key('q')} AS quote
        FROM (SELECT post_id, host, ts, unnest(quotes) AS q FROM posts WHERE quotes IS NOT NULL))
    WHERE quote IS NOT NULL)"""

POST_QUOTES = """post_quotes AS (
    SELECT post_id, ts, host, array_to_string(q, ',') AS content FROM (
        SELECT post_id, ts, host, list_filter(quotes, lambda x: x IS NOT NULL AND x <> '') AS q
        FROM posts WHERE host IS NOT NULL AND ts IS NOT NULL AND quotes IS NOT NULL)
    WHERE len(q) > 0)"""


def scored(table: str, keys: str, text: str) -> str:
    """Per row of ``table`` (keyed by ``keys``): pos_hits, neg_hits of ``text``."""
    return f"""(SELECT {keys}, coalesce(sum(l.pos), 0)::BIGINT AS pos_hits,
                   coalesce(sum(l.neg), 0)::BIGINT AS neg_hits
            FROM (SELECT {keys}, {trim_ctl('tok')} AS tok
                  FROM (SELECT {keys}, unnest(string_split(coalesce({text}, ''), ' ')) AS tok FROM {table})) t
            LEFT JOIN lexicon l ON l.word = t.tok
            GROUP BY {keys})"""


SENTIMENT = "CASE WHEN pos_hits + neg_hits > 0 THEN (pos_hits - neg_hits) / (pos_hits + neg_hits) ELSE 0.0 END"


def with_(*ctes: str) -> str:
    return "WITH " + ",\n".join(ctes) + "\n"


NORMALIZE_HOSTS_SQL = with_(POSTS) + "SELECT post_id, host FROM posts"
NORMALIZE_TIMES_SQL = with_(POSTS) + "SELECT post_id, ts FROM posts"
EXTRACT_LINKS_SQL = with_(POSTS, LINKS) + "SELECT post_id, pos, src, dst, ts FROM links"
UNDIRECTED_EDGES_SQL = with_(POSTS, LINKS) + (
    "SELECT post_id, pos, least(src, dst) AS host_a, greatest(src, dst) AS host_b, ts FROM links"
)
RESTRICT_POSTS_SQL = with_(POSTS, HOSTS) + "SELECT post_id, host FROM posts WHERE host IN (SELECT host FROM hosts)"
RESTRICT_LINKS_SQL = with_(POSTS, LINKS, HOSTS) + (
    "SELECT post_id, pos, src, dst, ts FROM links "
    "WHERE src IN (SELECT host FROM hosts) AND dst IN (SELECT host FROM hosts)"
)
HOST_DEGREE_SQL = with_(POSTS, LINKS, DEGREES) + "SELECT host, out_degree, in_degree, degree FROM degrees"
TWO_WAY_DEGREE_SQL = with_(POSTS, LINKS, DEGREES) + (
    "SELECT host, degree FROM degrees WHERE out_degree > 0 AND in_degree > 0"
)
ONE_ROLE_HOSTS_SQL = with_(POSTS, LINKS, DEGREES) + (
    "SELECT host, CASE WHEN in_degree = 0 THEN 'source_only' ELSE 'target_only' END AS role, degree "
    "FROM degrees WHERE in_degree = 0 OR out_degree = 0"
)
DEGREE_DISTRIBUTION_SQL = with_(POSTS, LINKS, DEGREES) + (
    "SELECT degree, count(*)::BIGINT AS hosts FROM degrees GROUP BY degree"
)
TOP_HOSTS_SQL = with_(POSTS, LINKS, DEGREES) + (
    "SELECT host, degree FROM degrees WHERE out_degree > 0 AND in_degree > 0 "
    "ORDER BY degree DESC, host ASC LIMIT 500"
)
EDGES = """edges AS (
    SELECT least(src, dst) AS host_a, greatest(src, dst) AS host_b, min(ts)::BIGINT AS first_ts
    FROM links WHERE ts IS NOT NULL
      AND src IN (SELECT host FROM hosts) AND dst IN (SELECT host FROM hosts)
    GROUP BY 1, 2)"""
EDGE_FIRST_SEEN_SQL = with_(POSTS, LINKS, HOSTS, EDGES) + "SELECT host_a, host_b, first_ts FROM edges"
DAILY_NEW_EDGES_SQL = with_(POSTS, LINKS, HOSTS, EDGES) + f"""
SELECT day, new_pairs, (sum(new_pairs) OVER (ORDER BY day))::BIGINT AS total_pairs
FROM (SELECT {day('first_ts')} AS day, count(*)::BIGINT AS new_pairs FROM edges GROUP BY 1)"""
DIRECTED_LINK_COUNTS_SQL = with_(POSTS, LINKS) + """
SELECT src, dst, count(*)::BIGINT AS links, count(DISTINCT post_id)::BIGINT AS posts,
       min(ts)::BIGINT AS first_ts, max(ts)::BIGINT AS last_ts
FROM links GROUP BY src, dst"""
DISTINCT_NEIGHBOR_DEGREE_SQL = with_(POSTS, LINKS) + """
, nodes AS (SELECT src AS host FROM links UNION SELECT dst FROM links)
, e AS (SELECT DISTINCT src, dst FROM links WHERE src <> dst)
SELECT n.host,
       (SELECT count(*) FROM e WHERE e.src = n.host)::BIGINT AS out_neighbors,
       (SELECT count(*) FROM e WHERE e.dst = n.host)::BIGINT AS in_neighbors,
       (SELECT count(*) FROM links l WHERE l.src = n.host AND l.dst = n.host)::BIGINT AS self_links
FROM nodes n"""
RECIPROCAL_HOST_PAIRS_SQL = with_(POSTS, LINKS) + """
SELECT host_a, host_b, links_ab, links_ba FROM (
    SELECT least(src, dst) AS host_a, greatest(src, dst) AS host_b,
           count(*) FILTER (WHERE src < dst)::BIGINT AS links_ab,
           count(*) FILTER (WHERE src > dst)::BIGINT AS links_ba
    FROM links WHERE src <> dst GROUP BY 1, 2)
WHERE links_ab > 0 AND links_ba > 0"""
HOST_LINK_PROFILE_SQL = with_(POSTS) + f"""
, per_link AS (
    SELECT p.post_id, p.host, l AS link, {host('l')} AS target
    FROM posts p, unnest(coalesce(p.links, [])) AS u(l) WHERE p.host IS NOT NULL)
, counts AS (
    SELECT host, count(link)::BIGINT AS links, count(target)::BIGINT AS valid_links,
           count(*) FILTER (WHERE target = host)::BIGINT AS self_links
    FROM per_link GROUP BY host)
SELECT h.host, h.posts, coalesce(c.links, 0)::BIGINT AS links, coalesce(c.valid_links, 0)::BIGINT AS valid_links,
       coalesce(c.self_links, 0)::BIGINT AS self_links,
       (coalesce(c.valid_links, 0) - coalesce(c.self_links, 0))::BIGINT AS external_links
FROM (SELECT host, count(*)::BIGINT AS posts FROM posts WHERE host IS NOT NULL GROUP BY host) h
LEFT JOIN counts c ON c.host = h.host"""
TOP_LINK_TARGETS_SQL = with_(POSTS, LINKS) + """
SELECT src, rank::INTEGER AS rank, dst, links FROM (
    SELECT src, dst, links, row_number() OVER (PARTITION BY src ORDER BY links DESC, dst ASC) AS rank
    FROM (SELECT src, dst, count(*)::BIGINT AS links FROM links WHERE src <> dst GROUP BY src, dst))
WHERE rank <= 5"""
TWO_HOP_REACH_SQL = with_(POSTS, LINKS) + """
, e AS (SELECT DISTINCT src, dst FROM links WHERE src <> dst)
, reach AS (SELECT src AS host, dst AS r FROM e
            UNION SELECT a.src, b.dst FROM e a JOIN e b ON a.dst = b.src)
SELECT o.host, o.one_hop, w.within_two FROM
    (SELECT src AS host, count(*)::BIGINT AS one_hop FROM e GROUP BY src) o
JOIN (SELECT host, count(*)::BIGINT AS within_two FROM reach WHERE host <> r GROUP BY host) w ON o.host = w.host"""
HOST_TRIANGLES_SQL = with_(POSTS, LINKS) + """
, u AS (SELECT DISTINCT least(src, dst) AS a, greatest(src, dst) AS b FROM links WHERE src <> dst)
, adj AS (SELECT a AS x, b AS y FROM u UNION ALL SELECT b, a FROM u)
, tri AS (SELECT u1.a AS p, u1.b AS q, u2.b AS r FROM u u1 JOIN u u2 ON u1.a = u2.a AND u1.b < u2.b
          JOIN u u3 ON u3.a = u1.b AND u3.b = u2.b)
SELECT n.x AS host, n.neighbors, coalesce(t.triangles, 0)::BIGINT AS triangles
FROM (SELECT x, count(*)::BIGINT AS neighbors FROM adj GROUP BY x) n
LEFT JOIN (SELECT h, count(*) AS triangles FROM (SELECT p AS h FROM tri UNION ALL SELECT q FROM tri
           UNION ALL SELECT r FROM tri) GROUP BY h) t ON t.h = n.x"""
POST_QUOTES_SQL = with_(POSTS, POST_QUOTES) + "SELECT post_id, ts, host, content FROM post_quotes"
QBHT = """qbht AS (
    SELECT ts, host, string_agg(content, ',' ORDER BY content) AS content
    FROM post_quotes WHERE host IN (SELECT host FROM hosts) GROUP BY ts, host)"""
QUOTES_BY_HOST_TIME_SQL = with_(POSTS, POST_QUOTES, HOSTS, QBHT) + "SELECT ts, host, content FROM qbht"
ORDER_RESULTS_SQL = with_(POSTS, POST_QUOTES, HOSTS, QBHT) + (
    "SELECT (row_number() OVER (ORDER BY ts, host))::BIGINT AS rank, ts, host, content FROM qbht"
)
QUOTE_FREQUENCY_SQL = with_(POSTS, KEYS) + """
SELECT quote, count(*)::BIGINT AS posts, count(DISTINCT host)::BIGINT AS hosts,
       min(ts)::BIGINT AS first_ts, max(ts)::BIGINT AS last_ts
FROM keys GROUP BY quote"""
QUOTE_FIRST_SOURCE_SQL = with_(POSTS, KEYS) + """
, timed AS (SELECT * FROM keys WHERE host IS NOT NULL AND ts IS NOT NULL)
, firsts AS (SELECT quote, min(ts) AS first_ts FROM timed GROUP BY quote)
SELECT f.quote, f.first_ts::BIGINT AS first_ts, min(t.host) AS first_host,
       count(DISTINCT t.host)::BIGINT AS hosts_at_first
FROM firsts f JOIN timed t ON t.quote = f.quote AND t.ts = f.first_ts
GROUP BY f.quote, f.first_ts"""
QUOTE_ADOPTION_LAG_SQL = with_(POSTS, KEYS) + """
, hq AS (SELECT host, quote, min(ts) AS hf FROM keys WHERE host IS NOT NULL AND ts IS NOT NULL GROUP BY host, quote)
, lags AS (SELECT hq.host, hq.hf - q.f AS lag FROM hq JOIN (SELECT quote, min(hf) AS f FROM hq GROUP BY quote) q
           ON q.quote = hq.quote)
SELECT host, count(*)::BIGINT AS quotes, count(*) FILTER (WHERE lag = 0)::BIGINT AS originated,
       list_sort(list(lag))[((count(*) - 1) // 2) + 1]::BIGINT AS median_lag, max(lag)::BIGINT AS max_lag
FROM lags GROUP BY host"""
TOP_QUOTES_PER_DAY_SQL = with_(POSTS, KEYS) + f"""
SELECT day, rank::INTEGER AS rank, quote, posts FROM (
    SELECT day, quote, posts, row_number() OVER (PARTITION BY day ORDER BY posts DESC, quote ASC) AS rank
    FROM (SELECT {day('ts')} AS day, quote, count(*)::BIGINT AS posts FROM keys WHERE ts IS NOT NULL GROUP BY 1, 2))
WHERE rank <= 10"""
QUOTE_BURSTS_SQL = with_(POSTS, KEYS) + f"""
, daily AS (SELECT quote, {day('ts')} AS day, count(*)::BIGINT AS posts FROM keys WHERE ts IS NOT NULL GROUP BY 1, 2)
SELECT d.quote, d.day, d.posts,
       coalesce((SELECT sum(e.posts) FROM daily e WHERE e.quote = d.quote
                 AND e.day >= d.day - 7 AND e.day < d.day), 0) / 7.0 AS baseline
FROM daily d
WHERE d.posts >= 5 AND d.posts >= 3 * coalesce((SELECT sum(e.posts) FROM daily e WHERE e.quote = d.quote
                 AND e.day >= d.day - 7 AND e.day < d.day), 0) / 7.0"""
HOST_QUOTE_OVERLAP_SQL = with_(POSTS, KEYS, HOSTS) + """
, hk AS (SELECT DISTINCT host, quote FROM keys WHERE host IN (SELECT host FROM hosts))
, n AS (SELECT host, count(*) AS n FROM hk GROUP BY host)
SELECT a.host AS host_a, b.host AS host_b, count(*)::BIGINT AS shared,
       count(*) / (max(na.n) + max(nb.n) - count(*)) AS jaccard
FROM hk a JOIN hk b ON a.quote = b.quote AND a.host < b.host
JOIN n na ON na.host = a.host JOIN n nb ON nb.host = b.host
GROUP BY a.host, b.host"""
NEAR_DUPLICATE_QUOTES_SQL = with_(POSTS, KEYS) + """
, sets AS (SELECT quote, list_distinct(list_filter(string_split(quote, ' '), lambda w: w <> '')) AS words
           FROM (SELECT DISTINCT quote FROM keys))
, big AS (SELECT * FROM sets WHERE len(words) >= 4)
SELECT quote_a, quote_b, similarity FROM (
    SELECT a.quote AS quote_a, b.quote AS quote_b,
           len(list_intersect(a.words, b.words)) / (len(a.words) + len(b.words) - len(list_intersect(a.words, b.words))) AS similarity
    FROM big a JOIN big b ON a.quote < b.quote)
WHERE similarity >= 0.8"""
HOST_DAILY_ACTIVITY_SQL = with_(POSTS) + f"""
SELECT host, {day('ts')} AS day, count(*)::BIGINT AS posts,
       sum(len(list_filter(coalesce(quotes, []), lambda x: x IS NOT NULL AND x <> '')))::BIGINT AS quotes,
       sum(len(list_filter(coalesce(links, []), lambda x: {host('x')} IS NOT NULL)))::BIGINT AS links
FROM posts WHERE host IS NOT NULL AND ts IS NOT NULL GROUP BY 1, 2"""
READ_LEXICON_SQL = with_(LEXICON) + "SELECT word, pos, neg FROM lexicon"
READ_HOST_LIST_SQL = with_(HOSTS) + "SELECT host FROM hosts"
LEXICON_SENTIMENT_SQL = with_(LEXICON) + f"""
SELECT post_id, idx, pos_hits, neg_hits, {SENTIMENT} AS sentiment
FROM {scored('quote_sentences', 'post_id, idx', 'text')}"""
QUOTE_ROWS = """quote_rows AS (
    SELECT post_id, ts, host, qpos, q FROM (
        SELECT post_id, ts, host, unnest(range(len(quotes))) AS qpos, quotes FROM posts WHERE quotes IS NOT NULL)
    CROSS JOIN LATERAL (SELECT quotes[qpos + 1] AS q)
    WHERE q IS NOT NULL AND q <> '')"""
HOST_TIME_SENTIMENT_SQL = with_(POSTS, HOSTS, LEXICON, QUOTE_ROWS) + f"""
, listed AS (SELECT * FROM quote_rows WHERE host IN (SELECT host FROM hosts) AND ts IS NOT NULL)
SELECT ts, host, pos_hits, neg_hits, {SENTIMENT} AS sentiment
FROM {scored('listed', 'ts, host', 'q')}"""
LONGEST_SENTENCE_SENTIMENT_SQL = """
SELECT post_id, CASE WHEN len > 0 THEN label / 4.0 ELSE 0.0 END AS sentiment FROM (
    SELECT post_id, label, len, row_number() OVER (PARTITION BY post_id ORDER BY len DESC, idx ASC) AS r
    FROM (SELECT post_id, idx, label, coalesce(length(text), 0) AS len FROM quote_sentences WHERE label IS NOT NULL))
WHERE r = 1"""
QUOTE_SENTIMENT_SQL = with_(POSTS, KEYS, LEXICON) + f"""
, kept AS (SELECT quote, count(*)::BIGINT AS posts FROM keys GROUP BY quote HAVING count(*) >= 3)
SELECT k.quote, k.posts, s.pos_hits, s.neg_hits, {SENTIMENT.replace('pos_hits', 's.pos_hits').replace('neg_hits', 's.neg_hits')} AS sentiment
FROM kept k JOIN {scored('kept', 'quote', 'quote')} s ON s.quote = k.quote"""
DAILY_QUOTES = f"""daily_quotes AS (
    SELECT post_id, qpos, host, {day('ts')} AS day, q FROM quote_rows WHERE ts IS NOT NULL)"""
HOST_DAILY_SENTIMENT_SQL = with_(POSTS, HOSTS, LEXICON, QUOTE_ROWS, DAILY_QUOTES) + f"""
, listed AS (SELECT * FROM daily_quotes WHERE host IN (SELECT host FROM hosts))
, s AS {scored('listed', 'post_id, qpos, host, day', 'q')}
SELECT host, day, count(*)::BIGINT AS quotes, sum(pos_hits)::BIGINT AS pos_hits, sum(neg_hits)::BIGINT AS neg_hits,
       CASE WHEN sum(pos_hits) + sum(neg_hits) > 0
            THEN (sum(pos_hits) - sum(neg_hits)) / (sum(pos_hits) + sum(neg_hits)) ELSE 0.0 END AS sentiment
FROM s GROUP BY host, day"""
CORPUS_DAILY_SENTIMENT_SQL = with_(POSTS, LEXICON, QUOTE_ROWS, DAILY_QUOTES) + f"""
, s AS {scored('daily_quotes', 'post_id, qpos, day', 'q')}
SELECT day, count(*)::BIGINT AS quotes, sum(pos_hits)::BIGINT AS pos_hits, sum(neg_hits)::BIGINT AS neg_hits,
       CASE WHEN sum(pos_hits) + sum(neg_hits) > 0
            THEN (sum(pos_hits) - sum(neg_hits)) / (sum(pos_hits) + sum(neg_hits)) ELSE 0.0 END AS sentiment,
       avg(CASE WHEN pos_hits > neg_hits THEN 1.0 ELSE 0.0 END) AS positive_share
FROM s GROUP BY day"""
LEXICON_LABEL_AGREEMENT_SQL = with_(LEXICON) + f"""
, labelled AS (SELECT * FROM quote_sentences WHERE label IS NOT NULL)
, s AS {scored('labelled', 'post_id, idx', 'text')}
SELECT CASE WHEN s.pos_hits > s.neg_hits THEN 'positive' WHEN s.pos_hits < s.neg_hits THEN 'negative'
            ELSE 'neutral' END AS lexicon_class,
       CASE WHEN l.label >= 3 THEN 'positive' WHEN l.label <= 1 THEN 'negative' ELSE 'neutral' END AS label_class,
       count(*)::BIGINT AS sentences
FROM labelled l JOIN s ON s.post_id = l.post_id AND s.idx = l.idx GROUP BY 1, 2"""
WORD_POLARITY_FROM_LABELS_SQL = f"""
WITH toks AS (
    SELECT label >= 3 AS positive, lower({trim_ctl('tok')}) AS word
    FROM (SELECT label, unnest(string_split(text, ' ')) AS tok FROM quote_sentences
          WHERE text IS NOT NULL AND label IS NOT NULL AND label <> 2))
SELECT word, pos_count, neg_count, (pos_count - neg_count) / (pos_count + neg_count) AS polarity FROM (
    SELECT word, count(*) FILTER (WHERE positive)::BIGINT AS pos_count,
           count(*) FILTER (WHERE NOT positive)::BIGINT AS neg_count
    FROM toks WHERE word <> '' GROUP BY word)
WHERE pos_count + neg_count >= 20"""
INVALID_POSTS_SQL = with_(POSTS) + """
SELECT post_id, url, time,
       CASE WHEN host IS NULL AND ts IS NULL THEN 'both' WHEN host IS NULL THEN 'host' ELSE 'time' END AS reason
FROM posts WHERE host IS NULL OR ts IS NULL"""
LATE_POSTS_REPORT_SQL = with_(POSTS) + """
, lags AS (SELECT host, floor(epoch_us(crawl_ts) / 1000000)::BIGINT - ts AS lag
           FROM posts WHERE host IS NOT NULL AND ts IS NOT NULL)
SELECT host, count(*)::BIGINT AS late_posts, max(lag)::BIGINT AS max_lag FROM lags WHERE lag > 86400 GROUP BY host"""
DUPLICATE_DELIVERIES_SQL = """
SELECT post_id, count(*)::BIGINT AS copies FROM web_posts GROUP BY post_id HAVING count(*) > 1"""
RECRAWL_CHANGES_SQL = f"""
WITH p AS (SELECT {trim_ctl('url')} AS url, post_id, quotes, crawl_ts FROM (SELECT DISTINCT ON (post_id) * FROM web_posts))
SELECT url, count(*)::BIGINT AS captures,
       (count(DISTINCT quotes) + max(CASE WHEN quotes IS NULL THEN 1 ELSE 0 END))::BIGINT AS quote_versions,
       min(crawl_ts) AS first_crawl, max(crawl_ts) AS last_crawl
FROM p WHERE url IS NOT NULL AND url <> '' GROUP BY url HAVING count(*) >= 2"""
HOST_LIST_AUDIT_SQL = with_(POSTS) + f"""
, seen AS (SELECT host FROM posts WHERE host IS NOT NULL
           UNION SELECT {host('l')} FROM posts, unnest(coalesce(links, [])) AS u(l))
, listed AS (SELECT line_no, split_part(line, chr(9), 1) AS host FROM allow_hosts)
SELECT line_no, host,
       CASE WHEN host = '' THEN 'empty'
            WHEN EXISTS (SELECT 1 FROM listed e WHERE e.host = listed.host AND e.line_no < listed.line_no) THEN 'repeat'
            WHEN host NOT IN (SELECT host FROM seen WHERE host IS NOT NULL) THEN 'unseen'
            ELSE 'ok' END AS status
FROM listed"""
LEXICON_AUDIT_SQL = r"""
SELECT list, line_no, word,
       CASE WHEN word = '' THEN 'empty'
            WHEN regexp_matches(word, '^[\x00-\x20]|[\x00-\x20]$') THEN 'padded'
            WHEN EXISTS (SELECT 1 FROM word_lists e WHERE e.list = w.list AND e.word = w.word AND e.line_no < w.line_no) THEN 'repeat'
            WHEN EXISTS (SELECT 1 FROM word_lists e WHERE e.list <> w.list AND e.word = w.word) THEN 'both'
            ELSE 'ok' END AS status
FROM word_lists w"""

# Dump lines to posts: the boundary above each line decides its post.
DUMP_POSTS = f"""tagged AS (
    SELECT file, line_no, text, split_part(text, chr(9), 1) AS tag, nullif(split_part(text, chr(9), 2), '') AS value
    FROM (SELECT file, line_no, {trim_ctl('line')} AS text FROM post_lines))
, scanned AS (
    SELECT *, max(CASE WHEN tag = 'P' THEN line_no * 2 + 1 WHEN text = '' THEN line_no * 2 END)
              OVER (PARTITION BY file ORDER BY line_no ROWS UNBOUNDED PRECEDING) AS code
    FROM tagged)
, owned AS (
    SELECT file, line_no, tag, value, code // 2 AS post_line FROM scanned
    WHERE code % 2 = 1 AND (tag = 'P' OR (tag IN ('T', 'Q', 'L') AND value IS NOT NULL)))
, dump_posts AS (
    SELECT file, post_line::BIGINT AS line_no,
           max(value) FILTER (WHERE tag = 'P') AS url,
           arg_max(value, (CASE WHEN {time_parses('value')} THEN 1 ELSE 0 END) * 10000000000 + line_no)
               FILTER (WHERE tag = 'T') AS time,
           coalesce(list(value ORDER BY line_no) FILTER (WHERE tag = 'Q'), []) AS quotes,
           coalesce(list(value ORDER BY line_no) FILTER (WHERE tag = 'L'), []) AS links
    FROM owned GROUP BY file, post_line)"""

READ_POSTS_SQL = with_(DUMP_POSTS) + "SELECT file, line_no, url, time, quotes, links FROM dump_posts"

DUMP_RESOLVED = f"""dposts AS (
    SELECT file, line_no, url, time, quotes, links, {host('url')} AS host, {ts('time')} AS ts FROM dump_posts)
, dlinks AS (
    SELECT file, line_no, src, dst, ts FROM (
        SELECT file, line_no, host AS src, {host('l')} AS dst, ts
        FROM dposts, unnest(links) AS u(l) WHERE host IS NOT NULL)
    WHERE dst IS NOT NULL)"""

DUMP_FILE_SUMMARY_SQL = with_(DUMP_POSTS, DUMP_RESOLVED) + """
SELECT l.file, l.lines, coalesce(p.posts, 0)::BIGINT AS posts, coalesce(p.clean_posts, 0)::BIGINT AS clean_posts,
       p.min_ts, p.max_ts
FROM (SELECT file, count(*)::BIGINT AS lines FROM post_lines GROUP BY file) l
LEFT JOIN (SELECT file, count(*) AS posts,
                  count(*) FILTER (WHERE host IS NOT NULL AND ts IS NOT NULL) AS clean_posts,
                  min(ts) FILTER (WHERE host IS NOT NULL AND ts IS NOT NULL)::BIGINT AS min_ts,
                  max(ts) FILTER (WHERE host IS NOT NULL AND ts IS NOT NULL)::BIGINT AS max_ts
           FROM dposts GROUP BY file) p ON p.file = l.file"""


def ingest_stats_sql(tags: str = "PTQL") -> str:
    checked = "(" + ", ".join(f"'{t}'" for t in tags) + ")"
    return with_(DUMP_POSTS) + f"""
SELECT count(*) FILTER (WHERE text <> '')::BIGINT AS total_lines,
       count(*) FILTER (WHERE tag IN {checked} AND tag IN ('P', 'L') AND value IS NOT NULL
                        AND NOT {url_legal('value')})::BIGINT AS bad_url,
       count(*) FILTER (WHERE tag IN {checked} AND (value IS NULL OR (tag IN ('P', 'L')
                        AND {url_legal('value')} AND {raw_host('value')} IS NULL)))::BIGINT AS bad_misc,
       count(*) FILTER (WHERE tag IN {checked} AND tag = 'T' AND value IS NOT NULL
                        AND NOT {time_parses('value')})::BIGINT AS bad_time
FROM tagged"""


INGEST_STATS_SQL = ingest_stats_sql("PTQL")

DUMP_DEGREES = """ddeg AS (
    SELECT host, sum(o) AS o, sum(i) AS i FROM (
        SELECT src AS host, 1 AS o, 0 AS i FROM dlinks UNION ALL SELECT dst, 0, 1 FROM dlinks)
    GROUP BY host)"""

NODE_DEGREE_JOB_SQL = with_(DUMP_POSTS, DUMP_RESOLVED, DUMP_DEGREES) + (
    "SELECT host, (o + i)::BIGINT AS degree FROM ddeg WHERE o > 0 AND i > 0"
)
EDGE_TIMESTAMPS_JOB_SQL = with_(DUMP_POSTS, DUMP_RESOLVED, HOSTS) + """
SELECT least(src, dst) AS host_a, greatest(src, dst) AS host_b, min(ts)::BIGINT AS first_ts
FROM dlinks WHERE ts IS NOT NULL AND src IN (SELECT host FROM hosts) AND dst IN (SELECT host FROM hosts)
GROUP BY 1, 2"""
DUMP_QUOTES = """dquotes AS (
    SELECT ts, host, array_to_string(q, ',') AS content FROM (
        SELECT ts, host, list_filter(quotes, lambda x: x IS NOT NULL AND x <> '') AS q FROM dposts
        WHERE host IS NOT NULL AND ts IS NOT NULL)
    WHERE len(q) > 0)"""
URL_QUOTES_JOB_SQL = with_(DUMP_POSTS, DUMP_RESOLVED, HOSTS, DUMP_QUOTES) + """
SELECT ts, host, string_agg(content, ',' ORDER BY content) AS content
FROM dquotes WHERE host IN (SELECT host FROM hosts) GROUP BY ts, host"""
HOST_SENTIMENT_JOB_SQL = with_(DUMP_POSTS, DUMP_RESOLVED, HOSTS, LEXICON) + f"""
, dq AS (SELECT ts, host, unnest(quotes) AS q FROM dposts
         WHERE host IS NOT NULL AND ts IS NOT NULL AND host IN (SELECT host FROM hosts))
, listed AS (SELECT * FROM dq WHERE q IS NOT NULL AND q <> '')
SELECT ts, host, pos_hits, neg_hits, {SENTIMENT} AS sentiment FROM {scored('listed', 'ts, host', 'q')}"""
CHAINED_CORPUS_RUN_SQL = with_(DUMP_POSTS, DUMP_RESOLVED, DUMP_DEGREES) + """
, top AS (SELECT host FROM ddeg WHERE o > 0 AND i > 0 ORDER BY o + i DESC, host ASC LIMIT 500)
SELECT least(src, dst) AS host_a, greatest(src, dst) AS host_b, min(ts)::BIGINT AS first_ts
FROM dlinks WHERE ts IS NOT NULL AND src IN (SELECT host FROM top) AND dst IN (SELECT host FROM top)
GROUP BY 1, 2"""
POSTS_INGEST_JOB_SQL = with_(DUMP_POSTS, DUMP_RESOLVED) + """
SELECT file, line_no, host, ts, list_filter(quotes, lambda x: x IS NOT NULL AND x <> '') AS quotes, links
FROM dposts WHERE host IS NOT NULL AND ts IS NOT NULL"""
POST_SENTIMENT_JOB_SQL = with_(POSTS, LEXICON, QUOTE_ROWS) + f"""
, lex AS {scored('quote_rows', 'post_id', 'q')}
, sent AS ({LONGEST_SENTENCE_SENTIMENT_SQL})
SELECT l.post_id, l.pos_hits, l.neg_hits,
       {SENTIMENT.replace('pos_hits', 'l.pos_hits').replace('neg_hits', 'l.neg_hits')} AS lexicon,
       s.sentiment AS sentence
FROM lex l LEFT JOIN sent s ON s.post_id = l.post_id"""
ALLOW_LIST_JOB_SQL = TOP_HOSTS_SQL
WRITE_RESULTS_SQL = with_(POSTS, LINKS, DEGREES) + (
    "SELECT host || chr(9) || degree::VARCHAR AS line FROM degrees WHERE out_degree > 0 AND in_degree > 0"
)

# Final results of the streaming jobs: the same rows a batch over the whole table gives.
STREAMING_TWO_WAY_DEGREE_SQL = TWO_WAY_DEGREE_SQL
STREAMING_EDGE_FIRST_SEEN_SQL = EDGE_FIRST_SEEN_SQL
HOURLY_HOST_POSTS_SQL = with_(POSTS) + """
SELECT host, to_timestamp(floor(ts / 3600) * 3600) AS window_start, count(*)::BIGINT AS posts
FROM posts WHERE host IS NOT NULL AND ts IS NOT NULL GROUP BY 1, 2"""
SLIDING_LINK_COUNTS_SQL = with_(POSTS, LINKS) + """
SELECT dst AS host, to_timestamp(start) AS window_start, count(*)::BIGINT AS links FROM (
    SELECT dst, floor(ts / 21600) * 21600 - 21600 * unnest([0, 1, 2, 3]) AS start FROM links WHERE ts IS NOT NULL)
GROUP BY 1, 2"""
ARRIVAL_LATENESS_SQL = with_(POSTS) + f"""
, a AS (SELECT floor(epoch_us(crawl_ts) / 1000000)::BIGINT AS crawl_s, ts FROM posts)
SELECT {day('crawl_s')} AS day, count(*)::BIGINT AS arrived, count(ts)::BIGINT AS timed,
       count(*) FILTER (WHERE crawl_s - ts > 86400)::BIGINT AS late, max(crawl_s - ts)::BIGINT AS max_lag
FROM a GROUP BY 1"""
STREAMING_QUOTE_COUNTS_SQL = with_(POSTS, KEYS) + f"""
SELECT quote, {day('ts')} AS day, count(*)::BIGINT AS posts FROM keys WHERE ts IS NOT NULL GROUP BY 1, 2"""
HOST_POSTING_SESSIONS_SQL = with_(POSTS) + """
, ordered AS (SELECT host, ts, post_id,
                     CASE WHEN ts - lag(ts) OVER (PARTITION BY host ORDER BY ts, post_id) <= 1800 THEN 0 ELSE 1 END AS new_session
              FROM posts WHERE host IS NOT NULL AND ts IS NOT NULL)
, numbered AS (SELECT host, ts, sum(new_session) OVER (PARTITION BY host ORDER BY ts, post_id ROWS UNBOUNDED PRECEDING) AS s
               FROM ordered)
SELECT host, min(ts)::BIGINT AS start_ts, max(ts)::BIGINT AS end_ts, count(*)::BIGINT AS posts FROM numbered GROUP BY host, s"""
TRENDING_HOSTS_SQL = with_(POSTS) + """
, hourly AS (SELECT host, floor(ts / 3600)::BIGINT * 3600 AS start, count(*)::BIGINT AS posts
             FROM posts WHERE host IS NOT NULL AND ts IS NOT NULL GROUP BY 1, 2)
, based AS (SELECT host, start, posts, coalesce(sum(posts) OVER (PARTITION BY host ORDER BY start
                RANGE BETWEEN 86400 PRECEDING AND 3600 PRECEDING), 0) / 24.0 AS baseline FROM hourly)
SELECT host, to_timestamp(start) AS window_start, posts, baseline FROM based WHERE posts >= 10 AND posts >= 3 * baseline"""
POSTS_UPSERT_BY_URL_SQL = f"""
WITH p AS (SELECT {trim_ctl('url')} AS url, post_id, crawl_ts, quotes FROM (SELECT DISTINCT ON (post_id) * FROM web_posts))
SELECT url, arg_max_null(post_id, (crawl_ts, post_id)) AS post_id, max(crawl_ts) AS crawl_ts,
       arg_max_null(quotes, (crawl_ts, post_id)) AS quotes, count(*)::BIGINT AS versions
FROM p WHERE url IS NOT NULL AND url <> '' GROUP BY url"""
WEB_POSTS_STREAM_INGEST_SQL = with_(POSTS) + "SELECT post_id, url, host, ts, crawl_ts FROM posts"

# Graph statements by recursion over the simple host graph (specifications for small
# corpora; the Spark plans iterate with checkpoints instead).
SIMPLE_EDGES = """e AS (SELECT DISTINCT src, dst FROM links WHERE src <> dst)
, nodes AS (SELECT src AS host FROM links UNION SELECT dst FROM links)"""

HOPS_FROM_HUB_SQL = with_(POSTS, LINKS, SIMPLE_EDGES) + """
, bfs AS (
    WITH RECURSIVE reach(host, hops) USING KEY (host) AS (
        SELECT host, 0 FROM nodes WHERE host = 'newswire-hub.example'
        UNION
        SELECT e.dst, min(r.hops + 1) FROM reach r JOIN e ON e.src = r.host
        WHERE e.dst NOT IN (SELECT host FROM recurring.reach)
        GROUP BY e.dst)
    SELECT * FROM reach)
SELECT host, hops::INTEGER AS hops FROM bfs"""

HOST_COMPONENTS_SQL = with_(POSTS, LINKS, SIMPLE_EDGES) + """
, und AS (SELECT src, dst FROM e UNION SELECT dst, src FROM e)
, labelled AS (
    WITH RECURSIVE cc(host, label) AS (
        SELECT host, host FROM nodes
        UNION
        SELECT u.dst, cc.label FROM cc JOIN und u ON u.src = cc.host)
    SELECT host, min(label) AS component FROM cc GROUP BY host)
SELECT host, component, count(*) OVER (PARTITION BY component)::BIGINT AS size FROM labelled"""

# k-core numbers: start from degrees; a host whose neighbours' h-index falls below
# its value takes the h-index, and only neighbours of changed hosts are revisited.
HOST_CORE_NUMBER_SQL = with_(POSTS, LINKS) + """
, u AS (SELECT DISTINCT least(src, dst) AS a, greatest(src, dst) AS b FROM links WHERE src <> dst)
, adj AS (SELECT a AS x, b AS y FROM u UNION ALL SELECT b, a FROM u)
, cores AS (
    WITH RECURSIVE core(host, k) USING KEY (host) AS (
        SELECT x, count(*) FROM adj GROUP BY x
        UNION
        SELECT hv.v, hv.h FROM (
            SELECT v, max(least(k, rn)) AS h FROM (
                SELECT a.x AS v, c.k, row_number() OVER (PARTITION BY a.x ORDER BY c.k DESC) AS rn
                FROM (SELECT DISTINCT a2.x FROM core ch JOIN adj a2 ON a2.y = ch.host) aff
                JOIN adj a ON a.x = aff.x
                JOIN recurring.core c ON c.host = a.y)
            GROUP BY v) hv
        JOIN recurring.core cur ON cur.host = hv.v
        WHERE hv.h < cur.k)
    SELECT * FROM core)
SELECT host, k::BIGINT AS core FROM cores"""
