"""Quality rules kept as a ledger of failure bits.

Every rule is evaluated once per document. The ledger stores the measurements
and one bit per failed rule; a policy is a versioned set of rules, so applying
another policy or asking what a rule costs reads bits, not texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLANKS = r"[\x20\x09-\x0D]+"

# In the order of their bits; never reorder, only append.
RULES: dict[str, str] = {
    "few_words": "n_words < 50",
    "repeated_windows": "100 * n_repeat_words > 50 * n_words",
    "symbols": "10 * n_symbols > 3 * n_words",
    "duplicate_lines": "100 * n_dup_lines > 60 * n_lines",
    "word_length": "word_chars < 2 * n_words or word_chars > 20 * n_words",
    "capitals": "100 * n_capitals > 60 * n_letters",
    "few_letters": "2 * n_letters < word_chars",
}

BASE = ("few_words", "repeated_windows")
POLICIES: dict[int, tuple[str, ...]] = {
    1: BASE,
    2: (*BASE, "symbols", "duplicate_lines", "word_length", "capitals", "few_letters"),
}


def bits(rules: tuple[str, ...]) -> int:
    """The bit mask of a set of rules."""
    return sum(1 << k for k, rule in enumerate(RULES) if rule in rules)


def _repeated_words(documents: DataFrame) -> DataFrame:
    """Add n_repeat_words: words lying in three-word windows that occur more than once.

    Most texts repeat no window and stop there. In the others, sorting the windows
    by hash and position puts equal ones side by side.
    """
    word = lambda i: F.get("__words", i)
    at = F.when(F.size("__words") >= 3, F.sequence(F.lit(0), F.size("__words") - 3)).otherwise(
        F.array().cast("array<int>"))
    hashed = documents.withColumn("__hashes", F.transform(
        at, lambda i: F.xxhash64(word(i), word(i + 1), word(i + 2))))
    repeats = F.size("__hashes") > F.size(F.array_distinct("__hashes"))
    placed = hashed.withColumn("__windows", F.when(repeats, F.sort_array(F.transform(
        "__hashes", lambda value, i: F.struct(value.alias("hash"), i.cast("long").alias("at"))))))

    def paired(window: Column, k: Column) -> Column:
        same = lambda other: F.coalesce(window["hash"] == F.get("__windows", other)["hash"], F.lit(False))
        return same(k - 1) | same(k + 1)

    starts = F.sort_array(F.transform(F.filter("__windows", paired), lambda window: window["at"]))
    # Starts come in order; each adds the words that the one before didn't cover.
    three, none = F.lit(3).cast("long"), F.lit(0).cast("long")
    covered = F.aggregate(
        starts, F.struct((-three).alias("last"), none.alias("words")),
        lambda seen, start: F.struct(start.alias("last"), (
            seen["words"] + F.least(three, start - seen["last"])).alias("words")),
        lambda seen: seen["words"])
    return placed.withColumn("n_repeat_words", F.coalesce(covered, none)).drop("__words", "__hashes", "__windows")


def ledger(documents: DataFrame) -> DataFrame:
    """Per document: doc_id, the measurements and `failed`, one bit per failed rule.

    Words are runs without ASCII blanks. A null text has no words and fails
    few_words. A duplicate line equals an earlier line and has a word.
    """
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    counted = documents.select(
        "doc_id", F.filter(F.split(text, BLANKS), lambda word: word != "").alias("__words"),
        lines.alias("__lines"),
        F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        F.regexp_count(text, F.lit(r"\p{Lu}")).cast("long").alias("n_capitals"),
        F.regexp_count(text, F.lit(r"[^\p{L}\x20\x09-\x0D]")).cast("long").alias("__others"))
    counted = counted.withColumns({
        "n_words": F.size("__words").cast("long"), "n_lines": F.size("__lines").cast("long"),
        "n_dup_lines": (F.size("__lines") - F.size(F.array_distinct("__lines"))).cast("long"),
        "word_chars": F.length(F.array_join("__words", "")).cast("long"),
    }).withColumn("n_letters", F.col("word_chars") - F.col("__others")).drop("__lines", "__others")
    measured = _repeated_words(counted)
    failed = [F.when(F.expr(rule), F.lit(1 << k)).otherwise(F.lit(0)) for k, rule in enumerate(RULES.values())]
    mask = failed[0]
    for bit in failed[1:]:
        mask = mask.bitwiseOR(bit)
    return measured.withColumn("failed", mask.cast("long"))


def passes(policy: int, failed: Column | str = "failed") -> Column:
    """Whether a document of the ledger passes a policy."""
    column = F.col(failed) if isinstance(failed, str) else failed
    return column.bitwiseAND(bits(POLICIES[policy])) == 0


def ablation(ledger: DataFrame, policy: int) -> DataFrame:
    """Per rule of a policy: documents that fail it, and that fail nothing else.

    Equal failure masks are counted first, so the rules are applied to one row
    per mask. A rule that nothing fails has zeros.
    """
    active = bits(POLICIES[policy])
    masks = ledger.groupBy(F.col("failed").bitwiseAND(active).alias("mask")).count()
    rules = F.array(*[F.struct(F.lit(rule).alias("rule"), F.lit(1 << k).cast("long").alias("bit"))
                      for k, rule in enumerate(RULES) if rule in POLICIES[policy]])
    per_rule = masks.select("mask", "count", F.explode(rules).alias("r")).select("mask", "count", "r.*")
    hit = F.col("mask").bitwiseAND(F.col("bit")) != 0
    return per_rule.groupBy("rule").agg(
        F.sum(F.when(hit, F.col("count")).otherwise(0)).alias("fail"),
        F.sum(F.when(F.col("mask") == F.col("bit"), F.col("count")).otherwise(0)).alias("fail_only_this"))
