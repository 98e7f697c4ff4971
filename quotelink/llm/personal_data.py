"""Spans of personal data: strict patterns, and what labelers agree on beside them.

E-mail addresses, IP addresses, payment cards and phone numbers are found by strict
patterns first. These drop a number that touches another one, since the whole run then
fails its check, and addresses spelt out with "at" and "dot". Such candidates are judged
by weak supervision:

1. Three labelers vote on every candidate: its form, a gazetteer (known endings, issuers,
   calling codes, public networks) and the words before it. Each may abstain.
2. Expectation-maximisation estimates how reliable each labeler is for each kind, from the
   number of candidates with each combination of votes.
3. A logistic classifier of a span's features is fitted to the resulting probabilities.
   Candidates that it gives one half or more are added to the strict spans.

Texts are read once, by built-in functions only. The driver sees how often each
combination of votes and features occurs, of which there are a few hundred.

Offsets count code points and ends are exclusive. NULL and empty texts have no spans. A
repeated row is judged each time; other columns are passed over, whatever their names.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelink.llm.store import saved
from quotelink.sources.tables import load_table

KINDS = ("email", "ip", "card", "phone")
# Possessive repeats and the looks behind keep long runs of one character linear.
STRICT = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"(?<![0-9])(?=[0-9][0-9 -]{15})[0-9]++(?:[ -][0-9]++)*+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
WIDE = {
    "email": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]{1,64}+(?:@| ?[(\[]at[)\]] ?| at )[A-Za-z0-9-]{1,63}+(?:(?:\.| ?[(\[]dot[)\]] ?| dot )[A-Za-z0-9-]{1,63}+)++",
    "ip": r"(?<![0-9.])[0-9]{1,3}+(?:\.[0-9]{1,3}+){3}(?![0-9]|\.[0-9])",
    "card": r"(?<![0-9])[0-9]{4}(?:[ -]?[0-9]{4}){3}(?![0-9])",
    "phone": r"(?<![0-9])(?:(?:\+|00)[0-9]{1,3}[ .-])?(?:\([0-9]{2,5}\) ?|[0-9]{2,5}[ .-])[0-9]{3,4}[ .-][0-9]{3,4}(?![0-9])",
}
# Endings of e-mail hosts, first digits of card issuers, and calling codes that are widely used.
ENDINGS = "com org net edu gov info io de fr es uk eu ch at it nl be ca au"
ISSUERS = r"^(?:4|5[1-5]|2[2-7]|3[47]|6)"
CALLING_CODES = r"^(?:\+|00)(?:1|7|20|27|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58])[^0-9]"
# Networks that no single person is reached at: private, local and reserved ones.
NO_PERSON = r"^(?:0|10|127|22[4-9]|2[3-5][0-9]|192\.168|169\.254)\."
# Words before a span that speak for it, and words that speak for some other number.
CUES = {
    "email": r"\b(?:e-?mail|mail|contact|write|correo|courriel|kontakt)\b",
    "ip": r"\b(?:ip|address|host|client|login|from|adresse)\b",
    "card": r"\b(?:card|visa|mastercard|credit|debit|karte|carte|tarjeta)\b",
    "phone": r"\b(?:tel|phone|call|fax|mobile|cell|telefon|téléphone|teléfono|handy)\b",
}
OTHER_NUMBERS = r"\b(?:order|invoice|isbn|issn|version|serial|token|key|item|ref|id|no)\b"
BEFORE = 24
# How often a labeler is taken to be right before any candidate is seen: form, gazetteer, context.
FIRST_GUESS = (0.9, 0.65, 0.8)


def possible(kind: str, text: Column) -> Column:
    """A quick look that spares most texts the search for a kind."""
    return text.contains("@") | text.contains("dot") if kind == "email" else text.rlike("[0-9]")


def found(kind: str, text: Column, pattern: str) -> Column:
    """All matches in turn, with start, end, value and the lower-case text just before."""
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    # Between the matches lies what splitting by them leaves.
    steps = F.zip_with(F.split(text, pattern, -1), values, lambda gap, value: F.struct(F.length(gap).alias("gap"), F.lower(F.right(gap, F.lit(BEFORE))).alias("before"), value.alias("value")))

    def add(state: Column, step: Column) -> Column:
        start = state["at"] + step["gap"]
        end = start + F.length(step["value"])
        span = F.struct(start.alias("start"), end.alias("end"), step["value"].alias("value"), step["before"].alias("before"))
        return F.when(step["value"].isNull(), state).otherwise(F.struct(end.alias("at"), F.concat(state["spans"], F.array(span)).alias("spans")))

    none = F.expr("cast(array() as array<struct<start:int,end:int,value:string,before:string>>)")
    spans = F.aggregate(steps, F.struct(F.lit(0).alias("at"), none.alias("spans")), add, lambda state: state["spans"])
    return F.when(possible(kind, text) & (F.size(values) > 0), spans).otherwise(none)


def digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def passes_luhn(value: Column) -> Column:
    """Whether the digits, every second one from the right doubled, sum to a multiple of ten."""
    plain = F.reverse(digits(value))
    doubled = F.translate(plain, "0123456789", "0246813579")
    places = F.sequence(F.lit(1), F.length(plain))
    total = F.aggregate(places, F.lit(0), lambda s, i: s + F.substring(F.when(i % 2 == 0, doubled).otherwise(plain), i, F.lit(1)).cast("int"))
    return total % 10 == 0


def small_parts(value: Column) -> Column:
    """Whether every part of a dotted number is 255 at most."""
    return value.rlike(r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]{1,2})(?:\.|$)){4}$")


CHECKS: dict[str, Callable[[Column], Column]] = {
    "email": lambda v: F.lit(True),
    "ip": small_parts,
    "card": lambda v: F.length(digits(v)).between(16, 19) & passes_luhn(v),
    "phone": lambda v: F.length(digits(v)).between(8, 15),
}


def places(spans: Column | str) -> Column:
    """Spans reduced to start and end."""
    return F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end")))


def strict(kind: str, text: Column) -> Column:
    return places(F.filter(found(kind, text, STRICT[kind]), lambda s: CHECKS[kind](s["value"])))


def votes(kind: str, span: Column) -> tuple[Column, Column, Column]:
    """What form, gazetteer and context say about a candidate: 1, 0 or NULL."""
    value = span["value"]
    form, listed = {
        "email": (F.when(value.contains("@"), 1), value.rlike(rf"(?:{'|'.join(ENDINGS.split())})$").cast("int")),
        "ip": (small_parts(value).cast("int"), (~value.rlike(NO_PERSON)).cast("int")),
        "card": (passes_luhn(value).cast("int"), value.rlike(ISSUERS).cast("int")),
        "phone": (value.rlike(r"^(?:\+|00)|\(").cast("int"), F.when(value.rlike(r"^(?:\+|00)"), value.rlike(CALLING_CODES).cast("int"))),
    }[kind]
    context = F.when(span["before"].rlike(CUES[kind]), 1).when(span["before"].rlike(OTHER_NUMBERS), 0)
    return form, listed, context


def candidates(kind: str, text: Column) -> Column:
    """Wide matches of a kind with their votes and, as words, the features of the span."""

    def judged(span: Column) -> Column:
        given = votes(kind, span)
        last = F.right(span["before"], F.lit(1))
        before = F.when(last == "", "start").when(last.rlike(r"\s"), "space").when(last.rlike(r"[\p{L}0-9]"), "word").otherwise("mark")
        features = [F.concat(F.lit(f"{name}="), F.coalesce(v.cast("string"), F.lit("-"))) for name, v in zip(("form", "listed", "context"), given)]
        features += [F.concat(F.lit("before="), before), F.concat(F.lit("spaced="), span["value"].rlike("[ -]").cast("string"))]
        return F.struct(span["start"].alias("start"), span["end"].alias("end"), F.array(*given).alias("votes"), F.array(*features).alias("features"))

    return F.transform(found(kind, text, WIDE[kind]), judged)


def vote_probabilities(counts: dict[tuple, int], rounds: int = 100) -> dict[tuple, float]:
    """Probability of each combination of votes to mark personal data, by expectation-maximisation.

    Both classes are taken to be equally likely, so that a kind that is nearly always
    right does not carry every candidate. Votes as first guessed are added, half as many
    as the labeler cast: where all candidates look alike, counts alone tell nothing.
    """
    right = [[1 - g, g] for g in FIRST_GUESS]  # share of votes for 1, in class 0 and in class 1
    share: dict[tuple, float] = {}
    for _ in range(rounds):
        for vote in counts:
            odds = 0.0
            for v, (low, high) in zip(vote, right):
                if v is not None:
                    odds += math.log(high / low) if v else math.log((1 - high) / (1 - low))
            share[vote] = 1 / (1 + math.exp(-odds))
        for j, guess in enumerate(FIRST_GUESS):
            prior = 1 + sum(n for vote, n in counts.items() if vote[j] is not None) / 2
            for c, first in ((0, 1 - guess), (1, guess)):
                cast = [(n * (share[vote] if c else 1 - share[vote]), vote[j]) for vote, n in counts.items() if vote[j] is not None]
                right[j][c] = (prior * first + sum(w for w, v in cast if v)) / (prior + sum(w for w, _ in cast))
    return share


def fit_classifier(rows: list[tuple[list[str], float, float]], rounds: int = 300) -> dict[str, float]:
    """Weights of features for rows of (features, probability, number of spans), by gradient steps."""
    total = sum(n for _, _, n in rows)
    weights: dict[str, float] = defaultdict(float)
    for _ in range(rounds):
        slope: dict[str, float] = defaultdict(float)
        for features, wanted, n in rows:
            miss = n / total * (wanted - 1 / (1 + math.exp(-sum(weights[f] for f in features))))
            for f in features:
                slope[f] += miss
        for f, s in slope.items():
            weights[f] += 2 * (s - 1e-4 * weights[f])
    return dict(weights)


def train(spans: DataFrame) -> dict[str, dict[str, float]]:
    """Classifier weights of each kind, from the candidates of all documents."""
    weights = {}
    for kind in KINDS:
        rows = spans.select(F.explode(f"{kind}_wide").alias("c")).groupBy("c.votes", "c.features").count().collect()
        counts: dict[tuple, int] = defaultdict(int)
        for given, _, n in rows:
            counts[tuple(given)] += n
        share = vote_probabilities(counts)
        weights[kind] = fit_classifier(sorted((features, share[tuple(given)], n) for given, features, n in rows))
    return weights


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Spans (start, end) in each text of ``docs`` (doc_id, text).

    Returns doc_id and for each kind two arrays by ascending start: ``<kind>_strict``, what
    the strict patterns find, and ``<kind>_added``, further spans that touch none of these.
    """
    text = F.coalesce("text", F.lit(""))
    spans = docs.select(
        "doc_id",
        *[strict(k, text).alias(f"{k}_strict") for k in KINDS],
        *[candidates(k, text).alias(f"{k}_wide") for k in KINDS],
    )
    spans = saved(spans, "personal-data")
    weights = train(spans)

    def added(kind: str) -> Column:
        known = F.create_map(*[F.lit(x) for item in weights[kind].items() for x in item]) if weights[kind] else None

        def accepted(span: Column) -> Column:
            score = F.aggregate(span["features"], F.lit(0.0), lambda s, f: s + F.coalesce(F.element_at(known, f), F.lit(0.0)))
            apart = [~F.exists(f"{k}_strict", lambda s: (s["start"] < span["end"]) & (span["start"] < s["end"])) for k in KINDS]
            keep = score >= 0
            for a in apart:
                keep = keep & a
            return keep

        wide = F.filter(f"{kind}_wide", accepted) if weights[kind] else F.col(f"{kind}_wide")
        return places(wide)

    return spans.select("doc_id", *[f"{k}_strict" for k in KINDS], *[added(k).alias(f"{k}_added") for k in KINDS])


def written(spans: dict[str, Column]) -> Column:
    """Spans as kind:start:end joined by commas, kind by kind."""

    def of(kind: str) -> Column:
        return F.transform(spans[kind], lambda s: F.concat_ws(":", F.lit(kind), s["start"], s["end"]))

    return F.array_join(F.concat(*map(of, spans)), ",")


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: counts and a digest of the strict spans, and all spans."""
    spans = find_personal_data(load_table(spark, data_dir, "documents"))
    sure = {k: F.col(f"{k}_strict") for k in KINDS}
    return spans.select(
        "doc_id",
        *[F.size(s).cast("long").alias(f"n_{k}") for k, s in sure.items()],
        F.sha2(written(sure), 256).alias("base_sha256"),
        written({k: F.array_sort(F.concat(s, f"{k}_added")) for k, s in sure.items()}).alias("spans"),
    )
