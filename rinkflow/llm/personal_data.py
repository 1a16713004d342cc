"""Personal data in documents: checked patterns, plus spans that labelers agree on.

E-mail and IP addresses, payment cards and phone numbers have patterns and
checks of their own. Other long tokens and numbers are only candidates. Regex,
gazetteer and context labelers vote on them; expectation-maximisation estimates
how reliable each labeler is from their agreement alone, and a logistic
classifier trained on the resulting probabilities decides.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rinkflow.llm.tables import stored

# `\G` or the look-behind keeps a search from starting anew inside a run that
# has failed already; possessive repeats keep long runs off the call stack.
PATTERNS: dict[str, str] = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"(?:\G|(?<![0-9]))[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
BYTE = r"0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"

# Candidates of the voting: long tokens without blanks, and long numbers.
CANDIDATES: dict[str, str] = {
    "secret": r"(?:\G|(?<![A-Za-z0-9+/_-]))[A-Za-z0-9+/_-]{20,}+",
    "account": PATTERNS["card"],
}
CONTEXT_CHARS = 24
BLOCK = 256

# Labelers that look at the token itself, at known beginnings, and at the words before it.
REGEX_LABELER = r"^(?=.*[0-9])(?=.*[A-Za-z])[A-Za-z0-9+/_-]{24,}$|^[0-9]{4}([ -]?[0-9]{4}){3}$"
GAZETTEER = ("AKIA", "ASIA", "ghp_", "gho_", "github_pat_", "glpat-", "xoxb-", "xoxp-", "sk-", "sk_live_",
             "pk_live_", "AIza", "ya29", "eyJ", "4", "51", "52", "53", "54", "55", "34", "37", "6011", "65")
CONTEXT_LABELER = (r"(?i)(token|secret|passw|pwd|api.?key|\bkey|auth|bearer|credential|card|visa|account|acct|"
                   r"iban|konto|cuenta|compte|tarjeta|carte|karte|ssn|passport)[^A-Za-z0-9]*$")
MIXED_LABELER = r"[0-9].*[A-Za-z].*[0-9].*[A-Za-z].*[0-9]"
LABELERS = ("regex", "gazetteer", "context", "mixed")

_SPANS = "array<struct<start:bigint,end:bigint,found:string,before:string>>"


def _spans(found: str, pattern: str, context: int = 0) -> Column:
    """Code-point spans of the matches held in a column, with the text before each.

    Ends are running sums over the matches and the text between them. Every step
    of a running sum copies what it has so far, so blocks of matches are summed
    each on its own and then moved to their place.
    """
    gaps = F.slice(F.split("text", pattern, -1), F.lit(1), F.size(found))
    empty, origin = F.array().cast(_SPANS), F.lit(0).cast("long")

    def step(seen: Column, pair: Column) -> Column:
        start = seen["at"] + F.length(pair["gap"])
        end = start + F.length(pair["match"])
        before = F.right(pair["gap"], F.lit(context)) if context else F.lit("")
        return F.struct(end.alias("at"), F.concat(seen["spans"], F.array(_span(start, end, pair["match"], before))).alias("spans"))

    def in_blocks(pairs: Column) -> Column:
        return F.transform(F.sequence(F.lit(0), F.floor((F.size(pairs) - 1) / BLOCK).cast("int")), lambda k: F.aggregate(
            F.slice(pairs, k * BLOCK + 1, F.lit(BLOCK)), F.struct(origin.alias("at"), empty.alias("spans")), step))

    def place(seen: Column, block: Column) -> Column:
        moved = F.transform(block["spans"], lambda s: _span(seen["at"] + s["start"], seen["at"] + s["end"], s["found"], s["before"]))
        return F.struct((seen["at"] + block["at"]).alias("at"), F.concat(seen["blocks"], F.array(moved)).alias("blocks"))

    # The array of one makes the text be split once, not once per block.
    blocks = F.transform(F.array(F.arrays_zip(gaps.alias("gap"), F.col(found).alias("match"))), in_blocks)[0]
    none = F.array().cast(f"array<{_SPANS}>")
    placed = F.aggregate(blocks, F.struct(origin.alias("at"), none.alias("blocks")), place, lambda seen: F.flatten(seen["blocks"]))
    return F.coalesce(F.when(F.size(found) > 0, placed), empty)


def _span(start: Column, end: Column, found: Column, before: Column) -> Column:
    return F.struct(start.alias("start"), end.alias("end"), found.alias("found"), before.alias("before"))


def _valid(kind: str, found: Column) -> Column:
    """The check that a match of a pattern must pass."""
    digits = F.regexp_replace(found, "[^0-9]", "")
    if kind == "ip":
        return found.rlike(rf"^{BYTE}(\.{BYTE}){{3}}$")
    if kind == "card":
        return F.length(digits).between(13, 19) & F.call_function("luhn_check", digits)
    if kind == "phone":
        return F.length(digits).between(9, 15)
    return F.lit(True)


def _votes(span: Column) -> Column:
    """One bit per labeler that takes the candidate for personal data."""
    known = reduce(Column.__or__, [span["found"].startswith(prefix) for prefix in GAZETTEER])
    votes = (span["found"].rlike(REGEX_LABELER), known, span["before"].rlike(CONTEXT_LABELER),
             span["found"].rlike(MIXED_LABELER))
    return reduce(Column.bitwiseOR, [F.when(vote, F.lit(1 << k)).otherwise(F.lit(0))
                                     for k, vote in enumerate(votes)])


def reliabilities(patterns: dict[int, int], rounds: int = 100) -> dict[int, float]:
    """Probability of personal data per vote pattern, from the patterns' counts alone.

    Two classes, labelers independent within each. The start takes a labeler to
    be right four times in five. There are at most 2^labelers patterns.
    """
    labelers = range(len(LABELERS))
    prior, hit, false = 0.5, [0.8] * len(LABELERS), [0.2] * len(LABELERS)
    belief: dict[int, float] = {}
    total = sum(patterns.values())
    for _ in range(rounds):
        for votes in patterns:
            yes, no = math.log(prior), math.log(1 - prior)
            for k in labelers:
                voted = votes >> k & 1
                yes += math.log(hit[k] if voted else 1 - hit[k])
                no += math.log(false[k] if voted else 1 - false[k])
            belief[votes] = 1 / (1 + math.exp(min(50.0, no - yes)))
        positive = sum(n * belief[v] for v, n in patterns.items())
        prior = (positive + 1) / (total + 2)
        for k in labelers:
            agreed = sum(n * belief[v] for v, n in patterns.items() if v >> k & 1)
            voted = sum(n for v, n in patterns.items() if v >> k & 1)
            hit[k] = (agreed + 0.8) / (positive + 1)
            false[k] = (voted - agreed + 0.2) / (total - positive + 1)
    return belief


def _classifier(candidates: DataFrame) -> tuple[list[float], float]:
    """Weights per labeler and an intercept, trained on the estimated probabilities.

    Candidates reach the driver as counts per vote pattern, 2^labelers rows at most.
    """
    counts = {row["votes"]: row["count"] for row in candidates.groupBy("votes").count().collect()}
    if not counts:
        return [0.0] * len(LABELERS), -1.0
    rows = [(*[float(votes >> k & 1) for k in range(len(LABELERS))], label, counts[votes] * weight + 1e-3)
            for votes, p in reliabilities(counts).items() for label, weight in ((1.0, p), (0.0, 1 - p))]
    table = candidates.sparkSession.createDataFrame(rows, [*LABELERS, "label", "weight"]).coalesce(1)
    features = VectorAssembler(inputCols=list(LABELERS), outputCol="features").transform(table)
    model = LogisticRegression(weightCol="weight", regParam=1e-4, maxIter=50).fit(features)
    return [float(w) for w in model.coefficients], float(model.intercept)


def personal_data(documents: DataFrame) -> DataFrame:
    """Per document: doc_id and `spans`, an array of (kind, start, end) in the whole text.

    Offsets count code points; ends are exclusive. Spans come by kind (email, ip,
    card, phone, then secret and account from the voting), then by start. A
    candidate that overlaps a checked span isn't reported again. Null texts
    have no spans.
    """
    found = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumns(
        {f"__{kind}": F.regexp_extract_all("text", F.lit(pattern), F.lit(0))
         for kind, pattern in {**PATTERNS, "secret": CANDIDATES["secret"]}.items()})
    sited = found.select(
        "doc_id", *[_spans(f"__{kind}", PATTERNS[kind], CONTEXT_CHARS if kind == "card" else 0).alias(kind)
                    for kind in PATTERNS],
        _spans("__secret", CANDIDATES["secret"], CONTEXT_CHARS).alias("secret"))
    voted = lambda spans: F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), _votes(s).alias("votes")))
    long_number = lambda s: (F.length(F.regexp_replace(s["found"], "[^0-9]", "")).between(12, 19)) & ~_valid("card", s["found"])
    narrow = lambda kind: F.transform(F.filter(kind, lambda s: _valid(kind, s["found"])), lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end")))
    scanned = stored(sited.select(
        "doc_id", *[narrow(kind).alias(kind) for kind in PATTERNS],
        voted("secret").alias("secret"), voted(F.filter("card", long_number)).alias("account")), "personal-data")

    candidates = scanned.select(F.explode(F.concat("secret", "account")).alias("c")).select("c.votes")
    weights, intercept = _classifier(candidates)

    def accepted(s: Column) -> Column:
        score = reduce(Column.__add__, [
            F.when(s["votes"].bitwiseAND(1 << k) != 0, F.lit(w)).otherwise(F.lit(0.0))
            for k, w in enumerate(weights)], F.lit(intercept))
        overlaps = reduce(Column.__or__, [
            F.exists(kind, lambda t: (t["start"] < s["end"]) & (s["start"] < t["end"])) for kind in PATTERNS])
        return (score > 0) & ~overlaps

    named = lambda kind, spans: F.transform(spans, lambda s: F.struct(F.lit(kind).alias("kind"), s["start"].alias("start"), s["end"].alias("end")))
    return scanned.select("doc_id", F.concat(
        *[named(kind, F.col(kind)) for kind in PATTERNS],
        *[named(kind, F.filter(kind, accepted)) for kind in CANDIDATES]).alias("spans"))
