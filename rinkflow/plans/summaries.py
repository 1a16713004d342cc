"""Player-game, team-game and season summary tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rinkflow.operators import players, teams
from rinkflow.operators.plays import NAME_COLUMNS
from rinkflow.functions.columns import kept_type

PLAYER_GAME_COLUMNS = [
    "Season", "Player", "Team", "position", "game_id", "game_date",
    "home_team", "away_team", "G", "A1", "A2", "PTS", "PrPTS", "GS", "SOG",
    "eGF", "eGA", "GF_pct", "PPG", "PPA1", "PPA2", "SHG", "SHA1", "SHA2",
    "FOW", "FOL", "PIM", "Blk", "TO", "SV", "GA",
]

TEAM_GAME_COLUMNS = [
    "Season", "game_id", "game_date", "home_team", "away_team", "Team", "GF",
    "GA", "SF", "SA", "SF_pct", "SF_5v5", "SA_5v5", "SF_5v5_pct", "BlkF",
    "BlkA", "GF_5v5", "GA_5v5", "GF_pp", "GA_pp", "GF_sh", "GA_sh", "FOW",
    "FOL", "periods", "Sh_pct", "Sv_pct", "PDO",
]

# Column names of the published CSV files (a dot where a percent sign was).
PUBLISHED_NAMES = {"SF_pct": "SF.", "SF_5v5_pct": "SF_5v5.", "Sh_pct": "Sh.",
                   "Sv_pct": "Sv.", "GF_pct": "GF."}


GAME_KEYS = ("game_id", "game_season", "game_date", "home_team", "away_team")


def _season(c: str = "game_season"):
    return F.col(c).try_cast("int").alias("Season")


def player_game_summary(plan, merge_on_ice: bool = False) -> DataFrame:
    """Per player and game: scoring, faceoff, penalty, on-ice and goalie counts.

    One pass over the plays: each play is exploded into the credits of all
    its roles, summed per (game, player, team) and given the roster position by
    a lookup inside the game's roster. Every
    step is keyed by ``game_id``, so the plan keeps the one exchange of the
    play build.

    Players are told apart by id: one listed twice counts once, and two of the
    same name have a row each. By default a player with both event and on-ice
    rows in a game gets two rows (event counts in one, on-ice counts in the
    other); ``merge_on_ice`` gives one row.
    """
    return _player_summary(plan.kept, players.roster_lookup(plan.current, with_ids=True), merge_on_ice)


def _player_summary(kept: DataFrame, rosters: DataFrame, merge_on_ice: bool) -> DataFrame:
    credits = players.role_credits(kept, GAME_KEYS)
    keys = [*GAME_KEYS, "player_id", "player", "team"] + ([] if merge_on_ice else ["on_ice"])
    placed = players.with_own_position(players.sum_credits(credits, keys), rosters)
    scored = players.derived_metrics(placed).withColumn("Season", _season())
    out = scored.withColumnsRenamed({"player": "Player", "team": "Team"})
    return out.select(*PLAYER_GAME_COLUMNS)


def team_game_summary(plan) -> DataFrame:
    """Per game, home row then away row: the full team-game table.

    All counts come from one aggregation per game over the plays.
    """
    return _team_summary(plan.kept)


def _team_summary(kept: DataFrame) -> DataFrame:
    table = teams.team_game_table(kept, keys=GAME_KEYS)
    keyed = table.withColumns({"Season": _season(), "Team": F.col("team")})
    return keyed.select(*TEAM_GAME_COLUMNS)


def _from_pbp(pbp: DataFrame) -> DataFrame:
    """A stored 43-column play-by-play table in the shape the roll-ups read.

    Player columns already hold names, which stand in for the ids too. Teams are only known by abbreviation
    there, so the acting team is compared with the home and away
    abbreviations (a play of a team without abbreviation is unknown).
    """
    return pbp.withColumnsRenamed({"event_type": "play_type"}).withColumns({
        "game_season": F.col("Season").cast("string"),
        "team_id": F.col("event_team"),
        "home_team_id": F.col("home_team"),
        "away_team_id": F.col("away_team"),
        **{f"{c}_id": F.col(c) for c in NAME_COLUMNS},
    })


def player_game_summary_from_pbp(pbp: DataFrame, rosters: DataFrame,
                                 merge_on_ice: bool = False) -> DataFrame:
    """The player-game table from a stored play-by-play table.

    ``pbp`` has the 43 columns of ``play_by_play`` (for example read back from
    where it was written, partitioned by season); ``rosters`` has one row
    per dressed player and game (``game_id``, ``player_name``, ``team``,
    ``position``, as ``game_rosters`` returns). Each game's roster is
    gathered into one array (a game's roster is bounded) and matched on
    ``game_id`` as in ``player_game_summary``.
    """
    entries = rosters.groupBy("game_id").agg(F.collect_list(F.struct(
        F.col("player_name").alias("id"), F.col("team"), F.col("position"))).alias("roster"))
    return _player_summary(_from_pbp(pbp), entries, merge_on_ice)


def team_game_summary_from_pbp(pbp: DataFrame) -> DataFrame:
    """The team-game table from a stored play-by-play table (one pass)."""
    return _team_summary(_from_pbp(pbp))


def player_season_totals(plan) -> DataFrame:
    """Per season, player, team and position: GP, G, A1, A2.

    Names and positions come from the game rosters (dressed players); games
    played counts distinct games listing the (name, team, position); goals
    and assists are summed over those games.

    One pass over the plays: credits of all plays (plus one marker row per
    game) are summed per game and player, then matched inside the game's
    roster, which is joined on ``game_id`` alone. The marker row lists the
    game's roster entries; credit rows take the positions of the entries
    with their name and team. Only the final season group-by shuffles.
    """
    credits = players.role_credits(plan.seasoned, ("game_id", "game_season"), game_marker=True)
    per = credits.groupBy("game_id", "game_season", "player", "team").agg(
        *[players.credit_sum(c) for c in ("G", "A1", "A2")])
    j = per.where(F.col("game_season").isNotNull()).join(
        players.roster_lookup(plan.current), "game_id", "left")
    roster = F.array_distinct(F.coalesce("roster", F.array()))
    match = F.filter(roster, lambda e: (e["name"] == F.col("player"))
                     & e["team"].eqNullSafe(F.col("team")))
    entry = lambda e, listed, g, a1, a2: F.struct(
        e["name"].alias("player"), e["team"].alias("team"), e["position"].alias("position"),
        F.lit(listed).alias("listed"), g.alias("G"), a1.alias("A1"), a2.alias("A2"))
    zero = F.lit(0).cast("bigint")
    listed = F.transform(roster, lambda e: entry(e, 1, zero, zero, zero))
    positions = F.array_distinct(F.transform(match, lambda e: e["position"]))
    credited = F.transform(positions, lambda pos: F.struct(
        F.col("player").alias("player"), F.col("team").alias("team"), pos.alias("position"),
        F.lit(0).alias("listed"), F.col("G").cast("bigint").alias("G"),
        F.col("A1").cast("bigint").alias("A1"), F.col("A2").cast("bigint").alias("A2")))
    rows = j.select("game_season", F.explode(
        F.when(F.col("player").isNull(), listed).otherwise(credited)).alias("r"))
    return rows.groupBy(F.col("game_season").alias("season"), F.col("r.player").alias("player"),
                        F.col("r.team").alias("team"), F.col("r.position").alias("position")).agg(
        F.sum("r.listed").cast("bigint").alias("GP"),
        *[F.coalesce(F.sum(f"r.{c}"), F.lit(0)).cast("bigint").alias(c) for c in ("G", "A1", "A2")])


def player_career_totals(plan) -> DataFrame:
    """Per player id: games and seasons listed, goals, assists, penalty minutes.

    One pass over the plays emits id credits (goal and penalty minutes to
    the acting player, an assist to each distinct assisting id) and one
    marker row per game carrying its season. These are summed per game and
    id, joined on ``game_id`` alone to the ids each current roster lists
    (games without plays keep their listing with no season), and rolled up
    per id in one shuffle. Credits count for every listed id, also from
    games that do not list it.
    """
    s = plan.simple
    real = kept_type("play_type")
    goal = real & (F.col("play_type") == "Goal")
    credit = lambda i, g, a, pim, when: F.when(when, F.struct(
        i.alias("id"), F.lit(g).alias("g"), F.lit(a).alias("a"), pim.cast("int").alias("pim")))
    rows = s.select("game_id", "game_season", F.explode(F.array(
        credit(F.lit(None).cast("string"), 0, 0, F.lit(0), F.col("event_seq") == 1),
        credit(F.col("primary_player_id"), 1, 0, F.lit(0),
               goal & F.col("primary_player_id").isNotNull()),
        credit(F.col("primary_player_id"), 0, 0, F.col("penalty_minutes"),
               real & (F.col("play_type") == "Penalty") & F.col("primary_player_id").isNotNull()),
        credit(F.col("assist_1_id"), 0, 1, F.lit(0), goal & F.col("assist_1_id").isNotNull()),
        credit(F.col("assist_2_id"), 0, 1, F.lit(0), goal & F.col("assist_2_id").isNotNull()
               & ~F.col("assist_2_id").eqNullSafe(F.col("assist_1_id"))),
    )).alias("c")).where(F.col("c").isNotNull())
    per_game = rows.groupBy("game_id", "game_season", F.col("c.id").alias("id")).agg(
        F.sum("c.g").alias("g"), F.sum("c.a").alias("a"), F.sum("c.pim").alias("pim"))
    listed_ids = F.array_distinct(F.transform(
        F.filter("roster_player", lambda r: r["roster_type"] == "player"), lambda r: r["id"]))
    rosters = plan.current.select("game_id", F.coalesce(listed_ids, F.array()).alias("ids"))
    j = rosters.join(per_game, "game_id", "left")
    item = lambda i, listed, g, a, pim: F.struct(
        i.alias("id"), F.lit(listed).alias("listed"), g.cast("bigint").alias("g"),
        a.cast("bigint").alias("a"), pim.cast("bigint").alias("pim"))
    zero = F.lit(0)
    listing = F.transform("ids", lambda i: item(i, 1, zero, zero, zero))
    # A null id is the game's marker row, or a game without plays.
    credited = F.array(item(F.col("id"), 0, F.col("g"), F.col("a"), F.col("pim")))
    out = j.select("game_id", "game_season", F.explode(
        F.when(F.col("id").isNull(), listing).otherwise(credited)).alias("r"))
    listed = F.col("r.listed") == 1
    g = out.groupBy(F.col("r.id").alias("player_id")).agg(
        F.max("r.listed").alias("_listed"),
        F.count_distinct(F.when(listed, F.col("game_id"))).alias("games"),
        F.count_distinct(F.when(listed, F.col("game_season"))).alias("seasons"),
        *[F.coalesce(F.sum(f"r.{c}"), F.lit(0)).cast("bigint").alias(n)
          for c, n in (("g", "goals"), ("a", "assists"), ("pim", "pim"))])
    return g.where(F.col("_listed") == 1).drop("_listed")
