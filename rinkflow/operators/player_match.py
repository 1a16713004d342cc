"""Match players of a published season table, which has no ids, to roster ids."""

from __future__ import annotations

import re
import unicodedata

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rinkflow.session import scratch_root

LEAST_PROBABILITY = 0.9
COUNTS = ("GP", "G", "A1", "A2")
# What is compared, with its number of outcomes from best to worst; -1 stands for unknown.
OUTCOMES = {"by_name": 4, "by_team": 2, "by_position": 2, "by_counts": 3}


def season_players(plan) -> DataFrame:
    """Per season, player id and team: name, position, games listed, goals and assists.

    Games without a known season are left out. A team that the documents don't
    name is null. Of several spellings the most frequent one counts.
    """
    scorers = F.when(F.col("play_type") == "Goal", F.array("primary_player_id", "assist_1_id", "assist_2_id"))
    games = plan.simple.groupBy("game_id").agg(
        F.first("game_season", ignorenulls=True).alias("season"), F.collect_list(scorers).alias("goals"))
    listed = plan.rosters.where("player_id is not null").groupBy("game_id", "player_id").agg(
        F.min_by(F.struct("player_name", "position", "team"), "source_pos").alias("r"))
    times = lambda role: F.sum(F.size(F.filter("goals", lambda g: g[role] == F.col("player_id"))))
    return (listed.join(games.where("season is not null"), "game_id")
            .groupBy("season", "player_id", F.col("r.team").alias("team"))
            .agg(F.mode("r.player_name", True).alias("player"), F.mode("r.position", True).alias("position"),
                 F.count("*").alias("GP"), *[times(role).alias(name) for role, name in enumerate(COUNTS[1:])]))


def _plain_letters() -> tuple[str, str]:
    """Latin letters with accents or strokes, and for each the letter without."""
    marked, plain = [], []
    for letter in map(chr, [*range(0xC0, 0x250), *range(0x1E00, 0x1F00)]):
        found = re.match(r"LATIN (?:SMALL|CAPITAL) LETTER ([A-Z]) WITH ", unicodedata.name(letter, ""))
        if found:
            marked.append(letter)
            plain.append(found[1].lower())
    return "".join(marked), "".join(plain)


def name_words(name: str) -> Column:
    """The words of a name in lower case, without accents, apostrophes and points, in alphabetical order."""
    letters = F.regexp_replace(F.lower(F.translate(name, *_plain_letters())), r"[\p{M}'’.]", "")
    return F.array_sort(F.filter(F.split(letters, r"[^\p{L}]+"), lambda w: w != ""))


def _keys(words: str, teams: Column) -> Column:
    """Players are compared if they share one of these.

    A key is the sound of one word with the first letter of another, or with a
    team, so a name may have one word that is spelt quite differently.
    """
    initials = F.array_distinct(F.transform(words, lambda w: F.left(w, F.lit(1))))
    beside = F.array_union(initials, F.transform(teams, lambda t: F.concat(F.lit("@"), t)))
    return F.array_distinct(F.flatten(F.transform(words, lambda w: F.transform(
        beside, lambda b: F.concat_ws("/", F.soundex(w), b)))))


def _by_name(a: Column, b: Column) -> Column:
    """0: same words, 1: few letters differ or stand elsewhere, 2: one name shortens the other or adds to it, 3: else."""
    def within(short: Column, long: Column) -> Column:
        return F.forall(short, lambda s: F.exists(long, lambda w: F.startswith(w, s) | F.startswith(s, w)))

    x, y = F.array_join(a, " "), F.array_join(b, " ")
    letters = lambda words: F.array_sort(F.split(F.array_join(words, ""), ""))
    near = (F.levenshtein(x, y) <= 0.2 * F.greatest(F.length(x), F.length(y))) | (letters(a) == letters(b))
    return F.when(x == y, 0).when(near, 1).when(within(a, b) | within(b, a), 2).otherwise(3)


def _by_counts(stints: Column) -> Column:
    """0: all counts equal those of one team or of the season, 1: they differ by one or a tenth in all, 2: else."""
    off = lambda s: sum((F.abs(s[c] - F.col(c)) for c in COUNTS), F.lit(0))
    allowed = F.greatest(F.lit(1), 0.1 * sum((F.col(c) for c in COUNTS), F.lit(0)))
    known = F.forall(F.array(*COUNTS), lambda n: n.isNotNull())
    return (F.when(~known, -1).when(F.exists(stints, lambda s: off(s) == 0), 0)
            .when(F.exists(stints, lambda s: off(s) <= allowed), 1).otherwise(2))


def match_odds(patterns: np.ndarray, pairs: np.ndarray, expected: float) -> np.ndarray:
    """The odds that pairs with these outcomes are the same player.

    `patterns` has a row per combination of outcomes and `pairs` how often each
    occurs; about `expected` of the pairs are the same player. How often each
    outcome occurs among equal and among different players is found by
    expectation-maximisation, so no labelled pairs are needed.
    """
    total = pairs.sum()
    share = min(max(expected / total, 1e-6), 0.5)
    shown = [[patterns[:, k] == level for level in range(size)] for k, size in enumerate(OUTCOMES.values())]
    # At first, equal players mostly have the best outcome, and different ones what all pairs have.
    same = [np.array([0.8] + [0.2 / (len(s) - 1)] * (len(s) - 1)) for s in shown]
    other = [np.array([pairs[at].sum() + 1.0 for at in s]) for s in shown]
    other = [o / o.sum() for o in other]
    before = np.zeros(len(pairs))
    while True:
        found = np.full(len(pairs), share / (1 - share))
        for s, m, u in zip(shown, same, other):
            for at, ratio in zip(s, m / u):
                found[at] *= ratio
        equal = pairs * found / (1 + found)
        if np.allclose(equal, before, rtol=1e-6, atol=1e-9):
            return found
        before = equal
        share = min(max(equal.sum() / total, 1e-6), 1 - 1e-6)
        same = [np.array([equal[at].sum() + 0.1 for at in s]) for s in shown]
        other = [np.array([(pairs - equal)[at].sum() + 0.1 for at in s]) for s in shown]
        same, other = [m / m.sum() for m in same], [u / u.sum() for u in other]


def match_players(published: DataFrame, players: DataFrame, least: float = LEAST_PROBABILITY) -> DataFrame:
    """The published rows with `player_id`, `roster_name` and the `probability` of the match.

    `published` has Season, Player, Team, position and the counts GP, G, A1 and A2;
    further columns stay, except former ones of the three names. `players` comes from `season_players`. Names may differ in
    accents, order, short forms, added names and misspellings. A traded player may
    have a row per team or one for the season. Each row takes its likeliest player
    of the season, unless another row of the same team fits that player better. Rows
    whose best match is less probable than `least`, such as one that fits two
    players alike, have no player_id. Rows without a name or season match nobody;
    repeated rows match alike.

    Only players that share the sound of a word and an initial or a team are
    compared, so the work grows with the number of players, not its square.
    """
    spark = published.sparkSession
    scratch_root(spark)  # where checkpoints go
    own = [F.col("Season").cast("string").alias("season"), F.col("Player").alias("player"), F.col("Team").alias("team"),
           "position", *COUNTS]
    row = F.to_json(F.struct(*own))
    rows = published.select(row.alias("row"), *own).distinct().withColumn("words", name_words("player"))
    rows = rows.withColumn("keys", _keys("words", F.array_compact(F.array("team"))))

    whole = F.struct(F.lit(None).cast("string").alias("team"), *[F.sum(c).alias(c) for c in COUNTS])
    known = players.groupBy("season", "player_id").agg(
        F.max_by("player", F.struct("GP", "player")).alias("roster_name"),
        F.max_by("position", F.struct("GP", "position")).alias("roster_position"),
        F.collect_list(F.struct("team", *COUNTS)).alias("stints"), whole.alias("whole"))
    known = known.withColumn("roster_words", name_words("roster_name"))
    known = known.withColumn("roster_keys", _keys("roster_words", F.array_compact("stints.team")))

    # Two that share several keys are compared at the first.
    pairs = (rows.withColumn("key", F.explode("keys"))
             .join(known.withColumn("key", F.explode("roster_keys")), ["season", "key"])
             .where(F.col("key") == F.array_intersect("keys", "roster_keys")[0]))
    alike = lambda same: F.when(same, 0).when(~same, 1).otherwise(-1)
    outcomes = {"by_name": _by_name(F.col("words"), F.col("roster_words")),
                "by_team": alike(F.array_contains(F.array_compact("stints.team"), F.col("team"))),
                "by_position": alike(F.col("position") == F.col("roster_position")),
                "by_counts": _by_counts(F.array_append("stints", F.col("whole")))}
    pairs = pairs.select("row", "season", "team", "player_id", "roster_name",
                         *[found.alias(name) for name, found in outcomes.items()]).checkpoint()

    # At most 144 combinations, whatever the number of players.
    seen = pairs.groupBy(*OUTCOMES).agg(F.count("*").alias("pairs")).orderBy(*OUTCOMES).collect()
    patterns = np.array([r[:-1] for r in seen], int).reshape(-1, len(OUTCOMES))
    odds = match_odds(patterns, np.array([r.pairs for r in seen], float), rows.count()) if seen else []
    weights = spark.createDataFrame([(*map(int, p), float(o)) for p, o in zip(patterns, odds)],
                                    ", ".join(f"{name} int" for name in OUTCOMES) + ", odds double")
    rivals = Window.partitionBy("season", "team", "player_id")
    best = (pairs.join(F.broadcast(weights), list(OUTCOMES))
            .withColumn("preferred", F.col("odds") == F.max("odds").over(rivals))
            .groupBy("row").agg(F.max_by(F.struct("player_id", "roster_name", "odds", "preferred"),
                                         F.struct("odds", "player_id")).alias("best"), F.sum("odds").alias("all_odds"))
            .withColumn("probability", F.col("best.odds") / (1 + F.col("all_odds"))))
    sure = F.col("best.preferred") & (F.col("probability") >= least)
    matches = best.select(F.col("row").alias("__row"), F.when(sure, F.col("best.player_id")).alias("player_id"),
                          F.when(sure, F.col("best.roster_name")).alias("roster_name"), "probability")
    kept = published.drop("player_id", "roster_name", "probability")
    return kept.withColumn("__row", row).join(matches, "__row", "left").drop("__row")
