"""Personal data in texts: strict patterns, and a classifier trained without labelled spans.

Strict patterns give the sure spans. For looser candidates (disguised addresses,
phone numbers without a country code, secrets), four labelers vote for or against
them, or abstain: the form of the span, a gazetteer of known beginnings and
endings, and the context before and after it. Expectation-maximisation over the
counts of all vote patterns estimates how often each labeler is right; one that
keeps contradicting the others loses its say. The resulting probabilities train a
logistic classifier on votes and shape, which decides about every candidate.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkboard.llm.tables import saved, table

KINDS = ("email", "ip", "card", "phone", "secret")
#: Possessive forms of the strict patterns; a match starts a run of its first class or follows another match.
STRICT = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?+[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
LOOSE = {
    "email": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++\x20?[\[(]at[\])]\x20?[A-Za-z0-9-]++(?:\x20?(?:\.|[\[(]dot[\])])\x20?[A-Za-z0-9-]++)++",
    "phone": r"(?<![0-9+(])(?:\([0-9]{2,4}\)\x20?|[0-9]{2,4}[\x20.-])[0-9]{3,4}[\x20.-][0-9]{3,4}(?![0-9])",
    "secret": r"(?<![A-Za-z0-9_-])(?=[A-Za-z_-]*+[0-9])(?=[0-9_-]*+[A-Za-z])[A-Za-z0-9_-]{16,}+",
}
#: For each labeler and kind, the patterns that make it vote for and against a candidate.
LABELERS = {
    "form": {"email": (r"[\[(]dot[\])]", r"[0-9]$"),
             "phone": (r"^[(0]", r"^[1-9][0-9]{1,2}([\x20.])[0-9]{3}\1[0-9]{3}$"),
             "secret": (r"^(?![0-9A-Fa-f]+$).*(?:[0-9]+[A-Za-z]+){3}", r"^[A-Za-z]+[0-9]+$|[_-][A-Za-z]+[_-][A-Za-z]+")},
    "known": {"email": (r"(?i)(?:com|org|net|edu|gov|info)$", r"(?i)(?:html?|pdf|png|jpg)$"),
              "phone": (r"^\(?0|^\(?555|[\x20.-]555[\x20.-]", r"^(?:19|20)[0-9]{2}[\x20.-](?:19|20)[0-9]{2}"),
              "secret": (r"^(?:AKIA|AIza|gh[op]_|glpat-|[sp]k[_-]|xox[abp]-|eyJ)", r"^[0-9A-Fa-f]{8}-(?:[0-9A-Fa-f]{4}-){3}[0-9A-Fa-f]{12}$")},
    "before": {"email": (r"(?i)(?:mail|contact|write|correo|courriel|kontakt)\W*$", r"(?i)(?:price|rate|version)\W*$"),
               "phone": (r"(?i)(?:phone|call|tel|fax|mobile|cell|llame|appel\w*|telefon\w*|anruf\w*)\W*$",
                         r"(?i)(?:size|order|isbn|version|serial|invoice|page|item|part|between)s?\W*$"),
               "secret": (r"(?i)(?:token|secret|passwo?r?d|key|bearer|credentials?)\W*$",
                          r"(?i)(?:commit|sha-?[0-9]*|md5|hash|checksum|digest|revision|[ug]uid|etag)\W*$")},
    "after": {"email": (r"^\W*(?i)(?:for|to) (?:details|questions|reach)", r"^\x20?[%$€]"),
              "phone": (r"^\W*(?i)(?:ext\b|extension)", r"^\x20?(?i)(?:[%$€]|[ckm]?m\b|k?g\b|px\b|usd\b|eur\b|units?\b|pieces?\b)"),
              "secret": (r"^[\"']", r"^\.(?i)(?:html?|pdf|png|jpe?g|txt|js|css|gz|zip)\b")},
}
SHAPE = ("digits", "marks", "size")
FEATURES = (*LABELERS, *SHAPE)
SPAN = f"array<struct<kind: int, start: int, end: int, {', '.join(f'{f}: int' for f in FEATURES)}>>"
SLICE = 256


def valid(kind: str, match: Column) -> Column:
    digits = F.regexp_replace(match, "[^0-9]", "")
    if kind == "ip":
        return F.forall(F.split(match, r"\."), lambda p: p.rlike("^0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])$"))
    if kind == "card":
        def add(total: Column, i: Column) -> Column:
            digit = F.substring(digits, F.length(digits) - i, F.lit(1)).cast("int")
            return total + F.when(i % 2 == 0, digit).when(digit > 4, digit * 2 - 9).otherwise(digit * 2)
        luhn = F.aggregate(F.sequence(F.lit(0), F.length(digits) - 1), F.lit(0), add) % 10 == 0
        return F.when(F.length(digits).between(13, 19), luhn).otherwise(False)
    return F.length(digits).between(9, 15) if kind == "phone" else F.lit(True)


def bound(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is worked out once, however often the body's own lambdas use it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def running(values: Column, fold: Callable[[Column], Column]) -> Column:
    """``fold`` of all values up to each one, itself included; slices keep the time for long arrays low."""
    def up_to(array: Column, folded: Column, i: Column) -> Column:
        whole = F.floor(i / SLICE).cast("int")
        rest = fold(F.slice(array, whole * SLICE + 1, i - whole * SLICE + 1))
        return F.when(whole == 0, rest).otherwise(fold(F.array(fold(F.slice(folded, F.lit(1), whole)), rest)))

    def slices(array: Column) -> Column:
        last = F.greatest(F.floor((F.size(array) - 1) / SLICE).cast("int"), F.lit(0))
        return F.transform(F.sequence(F.lit(0), last), lambda s: fold(F.slice(array, s * SLICE + 1, F.lit(SLICE))))

    return bound(values, lambda array: bound(slices(array), lambda folded: F.transform(array, lambda _, i: up_to(array, folded, i))))


def total(values: Column) -> Column:
    return F.aggregate(values, F.lit(0), lambda a, b: a + b)


def features(kind: str, match: Column, before: Column, after: Column) -> list[Column]:
    """The labelers' votes (1, 0 or -1) and the shape of a match, in small whole numbers."""
    if kind not in LOOSE:
        return [F.lit(0)] * len(FEATURES)
    seen = {"form": match, "known": match, "before": F.right(before, F.lit(24)), "after": F.left(after, F.lit(24))}
    votes = [F.when(seen[name].rlike(kinds[kind][0]), 1).when(seen[name].rlike(kinds[kind][1]), -1).otherwise(0)
             for name, kinds in LABELERS.items()]
    shape = [F.regexp_count(match, F.lit("[0-9]")), F.regexp_count(match, F.lit("[^0-9A-Za-z]")), F.floor(F.length(match) / 4).cast("int")]
    return votes + [F.least(s, F.lit(20)) for s in shape]


def found_spans(text: Column, matches: Column, kind: str, pattern: str, strict: bool) -> Column:
    """The matches with their places, worked out from the lengths of the text between them."""
    def spans(gaps: Column) -> Column:
        ends = running(F.zip_with(F.slice(gaps, F.lit(1), F.size(matches)), matches, lambda g, m: F.length(g) + F.length(m)), total)
        places = F.zip_with(matches, ends, lambda m, e: F.struct(m.alias("match"), e.alias("end")))
        known = F.transform(places, lambda p, i: F.struct(p["match"].alias("match"), p["end"].alias("end"),
                                                          F.get(gaps, i).alias("before"), F.get(gaps, i + 1).alias("after")))
        good = F.filter(known, lambda p: valid(kind, p["match"])) if strict else known
        return F.transform(good, lambda p: F.struct(
            F.lit(KINDS.index(kind)).alias("kind"), (p["end"] - F.length(p["match"])).alias("start"), p["end"].alias("end"),
            *[f.alias(n) for f, n in zip([F.lit(0)] * len(FEATURES) if strict else features(kind, p["match"], p["before"], p["after"]),
                                         FEATURES)]))

    none = F.array().cast(SPAN)
    return F.when(F.size(matches) > 0, bound(F.split(text, pattern, -1), spans).cast(SPAN)).otherwise(none)


def with_candidates(docs: DataFrame) -> DataFrame:
    """(row, base, loose): each input row, its sure spans and the further candidates that overlap none of them."""
    patterns = [("base", k, p) for k, p in STRICT.items()] + [("loose", k, p) for k, p in LOOSE.items()]
    rows = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"), F.coalesce(docs["text"], F.lit("")).alias("text"))
    rows = rows.select("row", "text", *[F.regexp_extract_all("text", F.lit(p), F.lit(0)).alias(f"{g}_{k}") for g, k, p in patterns])
    spans = {g: F.concat(*[found_spans(F.col("text"), F.col(f"{g}_{k}"), k, p, g == "base") for h, k, p in patterns if h == g])
             for g in ("base", "loose")}
    rows = rows.select("row", *[c.alias(g) for g, c in spans.items()])
    free = F.filter("loose", lambda s: ~F.exists("base", lambda b: (b["start"] < s["end"]) & (s["start"] < b["end"])))
    return rows.withColumn("loose", free)


def sigmoid(odds: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(odds, -30, 30)))


def reliabilities(votes: np.ndarray, counts: np.ndarray, rounds: int = 50) -> tuple[np.ndarray, np.ndarray]:
    """How often each labeler is right, and the probability that each vote pattern marks personal data.

    Labelers start as right in 8 of 10 cases, which also counts like ten votes.
    None falls below one half, where its votes have no weight.
    """
    right, prior = np.full(votes.shape[1], 0.8), 0.0
    cast = np.abs(votes) * counts[:, None]
    for _ in range(rounds):
        belief = sigmoid(prior + votes @ np.log(right / (1 - right)))
        agreed = np.where(votes > 0, belief[:, None], 1 - belief[:, None])
        right = np.clip(((cast * agreed).sum(0) + 8) / (cast.sum(0) + 10), 0.5, 0.99)
        share = (belief @ counts + 5) / (counts.sum() + 10)
        prior = np.log(share / (1 - share))
    return right, belief


def fit_weights(patterns: np.ndarray, counts: np.ndarray, rounds: int = 30) -> np.ndarray:
    """Logistic weights (constant, then one per feature) for the candidates of one kind.

    Patterns with a vote are the examples, rare ones counting like frequent ones.
    An average candidate that no labeler speaks for counts as not personal.
    """
    voters = len(LABELERS)
    voted = patterns[:, :voters].any(axis=1)
    if not voted.any():
        return np.zeros(patterns.shape[1] + 1)
    patterns = patterns[voted].astype(float)
    belief = reliabilities(patterns[:, :voters], counts[voted].astype(float))[1]
    plain = np.concatenate([np.zeros(voters), patterns[:, voters:].mean(0)])
    middle = plain.copy()
    x = np.column_stack([np.ones(len(patterns) + 1), np.vstack([patterns, plain]) - middle])
    goal, weights, ridge = np.append(belief, 0.0), np.zeros(x.shape[1]), np.diag([0.01] * (voters + 1) + [1.0] * len(SHAPE))
    for _ in range(rounds):
        guess = sigmoid(x @ weights)
        bend = (x * (guess * (1 - guess) + 1e-3)[:, None]).T @ x + ridge
        weights = weights - np.linalg.solve(bend, x.T @ (guess - goal) + ridge @ weights)
    weights[0] -= weights[1:] @ middle
    return weights


def fit_classifier(candidates: DataFrame) -> dict[str, list[float]]:
    """The weights for each kind, learned from the counts of equal votes and shapes over all candidates."""
    spans = candidates.select(F.explode("loose").alias("s")).groupBy("s.kind", *[f"s.{f}" for f in FEATURES]).count()
    rows = np.array(sorted(tuple(r) for r in spans.collect()), dtype=np.int64).reshape(-1, len(FEATURES) + 2)
    of_kind = {k: rows[rows[:, 0] == KINDS.index(k)] for k in LOOSE}
    return {k: fit_weights(r[:, 1:-1], r[:, -1]).tolist() for k, r in of_kind.items()}


def accepted(weights: dict[str, list[float]]) -> Column:
    """The sure spans and the candidates that the classifier takes, by kind and start."""
    def likely(s: Column) -> Column:
        scores = {k: sum((s[f] * w for f, w in zip(FEATURES, ws[1:])), F.lit(ws[0])) for k, ws in weights.items()}
        return F.coalesce(*[F.when(s["kind"] == KINDS.index(k), score > 0) for k, score in scores.items()], F.lit(False))
    return F.array_sort(F.concat("base", F.filter("loose", likely)))


def spelled(spans: Column) -> Column:
    """Spans as kind:start:end, joined by commas."""
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])))


def find_personal_data(docs: DataFrame) -> DataFrame:
    """(doc_id, base, spans) for each input row; null and empty texts have no spans, repeated rows stay."""
    candidates = saved(with_candidates(docs.select("doc_id", "text")).select("row.doc_id", "base", "loose"), "pii")
    return candidates.select("doc_id", "base", accepted(fit_classifier(candidates)).alias("spans"))


def replaced(text: Column, spans: Column) -> Column:
    """``text`` with each span, by start, replaced by its kind; overlapping spans give one replacement."""
    names = F.array(*[F.lit(f"<{k.upper()}>") for k in KINDS])

    def pieces(ends: Column) -> Column:
        def piece(s: Column, i: Column) -> Column:
            at = F.when(i > 0, F.get(ends, i - 1)).otherwise(0)
            return F.when(s["start"] < at, "").otherwise(F.concat(F.substring(text, at + 1, s["start"] - at), F.get(names, s["kind"])))
        return F.concat(F.array_join(F.transform(spans, piece), ""), F.substring(text, F.array_max(ends) + 1, F.length(text)))

    return bound(running(F.transform(spans, lambda s: s["end"]), F.array_max), pieces)


def redact(docs: DataFrame) -> DataFrame:
    """All rows and columns, with each piece of personal data in ``text`` replaced by its kind in angle brackets."""
    candidates = saved(with_candidates(docs), "pii")
    by_place = F.array_sort(F.transform(accepted(fit_classifier(candidates)), lambda s: F.struct(s["start"], s["end"], s["kind"])))
    rows = candidates.select("row", by_place.alias("spans"))
    clean = F.when(F.size("spans") > 0, replaced(F.col("row.text"), F.col("spans"))).otherwise(F.col("row.text"))
    return rows.select(*[clean.alias(c) if c == "text" else F.col("row").getField(c).alias(c) for c in docs.columns])


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """The personal data in every document: counts and a digest of the sure spans, and all spans."""
    found = find_personal_data(table(spark, folder, "documents"))
    kinds = F.transform("base", lambda s: s["kind"])
    counts = [(F.size("base") - F.size(F.array_remove(kinds, KINDS.index(k)))).cast("long").alias(f"n_{k}") for k in STRICT]
    return found.select("doc_id", *counts, F.sha2(spelled(F.array_sort("base")), 256).alias("base_sha256"),
                        spelled(F.col("spans")).alias("spans"))
