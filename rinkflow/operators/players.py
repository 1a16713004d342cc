"""Player roll-ups per game.

Every aggregate groups the enriched play table by keys that start with
``game_id``. The play table is already hash-partitioned by ``game_id``, so
these group-bys plan no new exchange. Counts that depend on skater numbers
keep three-valued logic: a goal whose power-play test is unknown makes the
count unknown.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rinkflow.functions.columns import count_if, full_name, kept_type, opponent, strict_count
from rinkflow.sources.schemas import ON_ICE

PLAYER_COUNTS = ["G", "A1", "A2", "SOG", "eGF", "eGA", "PPG", "PPA1", "PPA2",
                 "SHG", "SHA1", "SHA2", "FOW", "FOL", "PIM", "Blk", "TO", "SV",
                 "GA"]


def man_up(team: Column | None = None) -> Column:
    """The acting team has more skaters: the other side is below five."""
    team = F.col("event_team") if team is None else team
    return (((team == F.col("home_team")) & (F.col("away_skaters") < 5))
            | ((team == F.col("away_team")) & (F.col("home_skaters") < 5)))


def man_down(team: Column | None = None) -> Column:
    """The acting team is below five skaters."""
    team = F.col("event_team") if team is None else team
    return (((team == F.col("home_team")) & (F.col("home_skaters") < 5))
            | ((team == F.col("away_team")) & (F.col("away_skaters") < 5)))


def _is(t: str) -> Column:
    return F.col("play_type") == t


def player_event_counts(kept: DataFrame, keys=("game_id",)) -> DataFrame:
    """Counts by the acting player (role 1) and acting team."""
    goal = _is("Goal")
    pim = F.substring(F.col("event_detail"), 1, 1).try_cast("double")
    return (kept.where(F.col("event_player_1").isNotNull())
            .groupBy(*keys, F.col("event_player_1").alias("player"),
                     F.col("event_team").alias("team"))
            .agg(count_if(goal).alias("G"),
                 count_if(_is("Shot") | goal).alias("SOG"),
                 count_if(_is("Faceoff")).alias("FOW"),
                 count_if(_is("BlockedShot")).alias("Blk"),
                 count_if(_is("Turnover")).alias("TO"),
                 count_if(_is("Penalty")).alias("PEN"),
                 F.coalesce(F.sum(pim), F.lit(0.0)).alias("PIM"),
                 strict_count(goal & man_up()).alias("PPG"),
                 strict_count(goal & man_down()).alias("SHG")))


def player_primary_assists(kept: DataFrame, keys=("game_id",)) -> DataFrame:
    """First assists by role-2 player; rows with nothing to count dropped."""
    goal = _is("Goal")
    agg = (kept.where(F.col("event_player_2").isNotNull())
           .groupBy(*keys, F.col("event_player_2").alias("player"),
                    F.col("event_team").alias("team"))
           .agg(count_if(goal).alias("A1"),
                strict_count(goal & man_up()).alias("PPA1"),
                strict_count(goal & man_down()).alias("SHA1")))
    all_zero = ((F.col("A1") == 0) & (F.col("PPA1") == 0) & (F.col("SHA1") == 0))
    return agg.where(~F.coalesce(all_zero, F.lit(False)))


def player_secondary_assists(kept: DataFrame, keys=("game_id",)) -> DataFrame:
    """Second assists by role-3 player; no zero filter."""
    goal = _is("Goal")
    return (kept.where(F.col("event_player_3").isNotNull())
            .groupBy(*keys, F.col("event_player_3").alias("player"),
                     F.col("event_team").alias("team"))
            .agg(count_if(goal).alias("A2"),
                 strict_count(goal & man_up()).alias("PPA2"),
                 strict_count(goal & man_down()).alias("SHA2")))


def player_faceoff_losses_saves(kept: DataFrame, keys=("game_id",)) -> DataFrame:
    """Faceoffs lost and saves by role-2 player, credited to their own team.

    Grouped by the acting team first, then relabelled to its opponent.
    """
    agg = (kept.where(F.col("event_player_2").isNotNull())
           .groupBy(*keys, "home_team", "away_team",
                    F.col("event_player_2").alias("player"), "event_team")
           .agg(count_if(_is("Faceoff")).alias("FOL"),
                count_if(_is("Shot")).alias("SV")))
    agg = agg.where((F.col("FOL") > 0) | (F.col("SV") > 0))
    return agg.select(
        *keys, "player",
        opponent(F.col("event_team"), F.col("home_team"), F.col("away_team"))
        .alias("team"), "FOL", "SV")


def goalie_goals_against(kept: DataFrame, keys=("game_id",)) -> DataFrame:
    """Goals allowed per goalie in net, credited to the goalie's team.

    Every play by one side is a row for the other side's goalie; both
    sides come from one explode, so the plays are read once.
    """
    sides = []
    for side, other in (("home", "away"), ("away", "home")):
        faced = (F.coalesce(F.col("event_team") == F.col(f"{other}_team"), F.lit(False))
                 & F.col(f"{side}_goalie").isNotNull())
        sides.append(F.when(faced, F.struct(F.col(f"{side}_goalie").alias("goalie"),
                                            F.col(f"{side}_team").alias("team"))))
    rows = kept.select(*keys, _is("Goal").alias("_goal"), F.explode(F.array(*sides)).alias("s"))
    return (rows.where(F.col("s").isNotNull())
            .groupBy(*keys, F.col("s.goalie").alias("goalie"), F.col("s.team").alias("team"))
            .agg(count_if(F.col("_goal")).alias("GA")))


def _on_ice(kept: DataFrame, prefix: str, team: Column, keys) -> DataFrame:
    names = F.array(*[F.col(c) for c in ON_ICE if c.startswith(prefix)])
    rows = kept.select(*keys, team.alias("team"), F.explode(names).alias("player"))
    return rows.where(F.col("player").isNotNull())


def on_ice_plus(kept: DataFrame, keys=("game_id",)) -> DataFrame:
    """Times on ice for a goal for, from the plus columns."""
    rows = _on_ice(kept, "plus", F.col("event_team"), keys)
    return rows.groupBy(*keys, "team", "player").agg(
        F.count(F.lit(1)).alias("eGF"))


def on_ice_minus(kept: DataFrame, keys=("game_id",)) -> DataFrame:
    """Times on ice for a goal against, credited to the other team."""
    team = opponent(F.col("event_team"), F.col("home_team"), F.col("away_team"))
    rows = _on_ice(kept, "minus", team, keys)
    return rows.groupBy(*keys, "team", "player").agg(
        F.count(F.lit(1)).alias("eGA"))


# Counts that are unknown when a goal's skater test is unknown.
THREE_VALUED = ["PPG", "SHG", "PPA1", "SHA1", "PPA2", "SHA2"]
CREDIT_COUNTS = [c for c in PLAYER_COUNTS if c not in THREE_VALUED and c != "PIM"] + ["PEN"]

# Role codes of a credit: the game marker, the acting player, the first
# assist, the faceoff loser or shot goalie (for their own team), the second
# assist, the goalie in net against the other team, on ice for, on ice against.
MARKER, ACTOR, ASSIST_1, COUNTERPART, ASSIST_2, GOALIE, PLUS, MINUS = range(8)


def credit_test(name: str) -> Column:
    """The test a credit row passes to count toward ``name``.

    Reads the credit's ``role`` and the play columns that ``role_credits``
    keeps. Three-valued counts are null where the skater test is unknown.
    """
    r = F.col("role")
    t = F.col("play_type")
    goal = lambda: t == "Goal"
    mu, md = (lambda: F.col("_man_up")), (lambda: F.col("_man_down"))
    tests = {
        "G": lambda: (r == ACTOR) & goal(), "SOG": lambda: (r == ACTOR) & t.isin("Shot", "Goal"),
        "FOW": lambda: (r == ACTOR) & (t == "Faceoff"),
        "Blk": lambda: (r == ACTOR) & (t == "BlockedShot"),
        "TO": lambda: (r == ACTOR) & (t == "Turnover"),
        "PEN": lambda: (r == ACTOR) & (t == "Penalty"),
        "A1": lambda: r == ASSIST_1, "A2": lambda: (r == ASSIST_2) & goal(),
        "FOL": lambda: (r == COUNTERPART) & (t == "Faceoff"),
        "SV": lambda: (r == COUNTERPART) & (t == "Shot"),
        "GA": lambda: (r == GOALIE) & goal(), "eGF": lambda: r == PLUS,
        "eGA": lambda: r == MINUS,
        "PPG": lambda: (r == ACTOR) & goal() & mu(), "SHG": lambda: (r == ACTOR) & goal() & md(),
        "PPA1": lambda: (r == ASSIST_1) & mu(), "SHA1": lambda: (r == ASSIST_1) & md(),
        "PPA2": lambda: (r == ASSIST_2) & goal() & mu(),
        "SHA2": lambda: (r == ASSIST_2) & goal() & md(),
    }
    return tests[name]()


def credit_sum(name: str) -> Column:
    """Sum of a count over credit rows; an unknown three-valued count is 0.

    Matches summing the per-role tables with nulls skipped: a role table's
    unknown count is null there and contributes nothing.
    """
    if name == "PIM":
        return F.sum(F.when(F.col("role") == ACTOR, F.col("_pim")).otherwise(0.0)).alias("PIM")
    test = credit_test(name)
    total = F.sum(F.when(test, 1).otherwise(0))
    if name in THREE_VALUED:
        total = F.when(F.max(test.isNull().cast("int")) == 1, F.lit(0)).otherwise(total)
    return total.cast("bigint").alias(name)


def role_credits(kept: DataFrame, carry=("game_id",), game_marker: bool = False) -> DataFrame:
    """Every credit a play gives a player, one row each, in one pass.

    The per-role tables above each read the plays once; this explodes each
    play into (player, team, role) credits instead, so a summary over all
    roles scans and orders the plays a single time; ``credit_sum`` then
    counts per role. A credit is emitted only where the role's table would
    hold a row: first assists only on goals (the table drops all-zero rows),
    faceoff losses and saves only on faceoffs and shots, goalie rows on
    every play by the other team.

    With ``game_marker``, ``kept`` may hold all plays of a game: credits come
    only from plays with a real type, and the game's first play in event
    order adds one marker credit with a null player, so every game with
    plays is present in the output.
    """
    ptype = F.col("play_type")
    goal = ptype == "Goal"
    team, home, away = F.col("event_team"), F.col("home_team"), F.col("away_team")
    other = opponent(team, home, away)
    p1, p2, p3 = F.col("event_player_1"), F.col("event_player_2"), F.col("event_player_3")

    def credit(player: str | None, side: Column, role: int, when: Column) -> Column:
        name, player_id = ((F.col(player), F.col(f"{player}_id")) if player
                           else [F.lit(None).cast("string")] * 2)
        return F.when(when, F.struct(name.alias("player"), player_id.alias("player_id"),
                                     side.alias("team"), F.lit(role).alias("role")))

    credits = [
        credit("event_player_1", team, ACTOR, p1.isNotNull()),
        credit("event_player_2", team, ASSIST_1, p2.isNotNull() & goal),
        credit("event_player_2", other, COUNTERPART, p2.isNotNull() & ptype.isin("Faceoff", "Shot")),
        credit("event_player_3", team, ASSIST_2, p3.isNotNull()),
        credit("home_goalie", home, GOALIE,
               F.coalesce(team == away, F.lit(False)) & F.col("home_goalie").isNotNull()),
        credit("away_goalie", away, GOALIE,
               F.coalesce(team == home, F.lit(False)) & F.col("away_goalie").isNotNull()),
    ]
    for c in ON_ICE:
        plus = c.startswith("plus")
        credits.append(credit(c, team if plus else other, PLUS if plus else MINUS,
                              F.col(c).isNotNull()))
    if game_marker:
        real = F.coalesce(kept_type("play_type"), F.lit(False))
        credits = [F.when(real, c) for c in credits]
        credits.append(credit(None, F.lit(None).cast("string"), MARKER, F.col("event_seq") == 1))
    pim = F.coalesce(F.substring(F.col("event_detail"), 1, 1).try_cast("double"), F.lit(0.0))
    rows = kept.select(*carry, "play_type", man_up().alias("_man_up"),
                       man_down().alias("_man_down"), pim.alias("_pim"),
                       F.explode(F.array(*credits)).alias("c"))
    return rows.where(F.col("c").isNotNull()).select(
        *carry, "c.player", "c.player_id", "c.team", "c.role",
        F.col("c.role").isin(PLUS, MINUS).alias("on_ice"),
        "play_type", "_man_up", "_man_down", "_pim")


def sum_credits(credits: DataFrame, keys) -> DataFrame:
    """Every player count summed per ``keys`` (see ``credit_sum``)."""
    return credits.groupBy(*keys).agg(*[credit_sum(c) for c in CREDIT_COUNTS + ["PIM"]
                                        + THREE_VALUED])


def merged_roles(kept: DataFrame, keys=("game_id",)) -> DataFrame:
    """All roles merged into one row per (keys, player, team).

    One explode of per-play credits and one group-by stand in for seven
    role tables and six full outer joins; a missing or unknown count becomes
    0. Null teams form their own group.
    """
    return sum_credits(role_credits(kept, keys), [*keys, "player", "team"])


def roster_lookup(current: DataFrame, with_ids: bool = False) -> DataFrame:
    """Per current document: the dressed players as (name, team, position), or with id first.

    Built inside the document row with higher-order functions; the team is
    the abbreviation of the team_instance elements sharing the player's
    roster_id, null when none matches or they disagree (as in game_rosters).
    """
    dressed = F.filter("roster_player", lambda r: r["roster_type"] == "player")

    def entry(r):
        abbrevs = F.transform(F.filter("team_instance",
                                       lambda t: t["roster_id"] == r["roster_id"]),
                              lambda t: t["abbrev"])
        team = F.when(F.size(F.array_distinct(abbrevs)) <= 1,
                      F.try_element_at(abbrevs, F.lit(1)))
        return F.struct(*([r["id"].alias("id")] if with_ids else []),
                        full_name(r["first_name"], r["last_name"]).alias("name"),
                        team.alias("team"), r["position"].alias("position"))

    return current.select("game_id", F.transform(dressed, entry).alias("roster"))


def with_positions(per_player: DataFrame, rosters: DataFrame) -> DataFrame:
    """Position of each (game_id, player, team) row from its game's roster.

    ``rosters`` comes from ``roster_lookup``. The join is on ``game_id``
    alone, so both sides keep the partitioning of the play plan and no
    exchange is added; names are then matched inside the game's roster
    (team compared null-safe). Every matching entry gives a row, as a join
    on name and team would; no match gives one row with a null position.
    """
    j = per_player.join(rosters, "game_id", "left")
    match = F.filter(F.coalesce("roster", F.array()),
                     lambda e: (e["name"] == F.col("player")) & e["team"].eqNullSafe(F.col("team")))
    return j.select(*[c for c in per_player.columns],
                    F.explode_outer(F.transform(match, lambda e: e["position"])).alias("position"))


def with_own_position(per_player: DataFrame, rosters: DataFrame) -> DataFrame:
    """The position of each (game_id, player_id, team) row: one row stays one row.

    ``rosters`` has one array of (id, team, position) per game. A player listed
    more than once takes the first listing with the row's team, else the first
    of all; an unlisted player has a null position.
    """
    j = per_player.join(rosters, "game_id", "left")
    own = F.filter("roster", lambda e: e["id"] == F.col("player_id"))
    of_team = F.filter("roster", lambda e: (e["id"] == F.col("player_id")) & e["team"].eqNullSafe(F.col("team")))
    first = lambda found: F.get(found, 0)["position"]
    return j.withColumn("position", F.when(F.size(of_team) > 0, first(of_team)).otherwise(first(own))).drop("roster")


def derived_metrics(df: DataFrame) -> DataFrame:
    """Points, primary points, on-ice goal share and game score."""
    gs_goalie = 0.14 * F.col("SV") - F.col("GA")
    gs_skater = (F.col("G") + 0.64 * (F.col("A1") + F.col("A2"))
                 + 0.11 * F.col("SOG") + 0.12 * (F.col("FOW") - F.col("FOL"))
                 - 0.17 * (F.col("PIM") / 2))
    return df.withColumns({
        "PTS": (F.col("G") + F.col("A1") + F.col("A2")).cast("bigint"),
        "PrPTS": (F.col("G") + F.col("A1")).cast("bigint"),
        "GF_pct": F.try_divide(F.col("eGF").cast("double"),
                               (F.col("eGF") + F.col("eGA")).cast("double")),
        "GS": F.when(F.col("position").isNull(), None)
        .when(F.col("position") == "G", gs_goalie).otherwise(gs_skater)
        .cast("double"),
    })
