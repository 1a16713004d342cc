"""Per-play enrichment: clock, event order, roles, penalties, names, score.

``play_frame`` explodes the current documents once and resolves every lookup
that lives inside the same document (team abbreviations, roster names)
without a join. ``ordered_plays`` adds the event-order windows; all of them
share ``partitionBy(game_id)`` so one exchange serves the whole chain.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rinkflow.functions.columns import (SHOT_OR_GOAL, first_match, kept_type,
                                        num, penalty_minutes)
from rinkflow.operators.documents import (FLAT_COLUMNS, explode_split_plays, split_field,
                                         with_document_lookups)
from rinkflow.sources.schemas import ON_ICE

# Length of a period in seconds; the clock counts down from it every period.
PERIOD_SECONDS = 1200

NAME_COLUMNS = ["event_player_1", "event_player_2", "event_player_3",
                "home_goalie", "away_goalie"] + ON_ICE


def event_player_2(ptype: Column, field=F.col) -> Column:
    """Second player role by play type: counterpart or first assist."""
    return (F.when(ptype == "Faceoff", field("p.play_summary.loser_id"))
            .when(ptype == "Shot", field("p.play_summary.goalie_id"))
            .when(ptype == "Penalty", field("p.play_summary.served_by_id"))
            .when(ptype == "Goal", field("p.play_summary.assist_1_id")))


def play_frame(current: DataFrame, period_seconds: int = PERIOD_SECONDS,
               minutes: dict[str, int] | None = None) -> DataFrame:
    """One row per play of the current documents with lookups resolved.

    ``current`` holds whole documents, or documents whose plays were split
    into one array per field (``split_plays``), so that play fields a job
    never reads are pruned from the scan and the shuffle.

    Columns: the flat text fields, typed clock fields, team abbreviations
    (home_team, away_team, event_team), role ids and, for the 17 player id
    columns, their ids (``*_id``) and names from the same document's roster.
    """
    docs = with_document_lookups(current)
    if "plays" in current.columns:
        p = docs.select(*DOC_LOOKUP_COLUMNS, F.posexplode("plays").alias("source_pos", "p"))
        return enrich_play_rows(p, period_seconds, minutes)
    p = explode_split_plays(docs, DOC_LOOKUP_COLUMNS)
    return enrich_play_rows(p, period_seconds, minutes, field=split_field)


DOC_LOOKUP_COLUMNS = ["game_id", "doc_id", "home_team_id", "away_team_id",
                      "home_team", "away_team", "names", "team_instance"]


def enrich_play_rows(p: DataFrame, period_seconds: int = PERIOD_SECONDS,
                     minutes: dict[str, int] | None = None, field=F.col) -> DataFrame:
    """Resolve one play struct ``p`` per row against its document lookups.

    ``p`` rows carry the ``DOC_LOOKUP_COLUMNS`` of their game, a
    ``source_pos`` and the play struct ``p``. The clock counts down from
    ``period_seconds`` in every period, overtime included; ``minutes`` maps
    penalty types to their length. ``field`` reads a play field by its path
    (``p.min``); plays exploded from split documents keep each field as its
    own column.
    """
    ptype = field("p.play_type")
    ids = {
        "event_player_1": field("p.primary_player_id"),
        "event_player_2": event_player_2(ptype, field),
        "event_player_3": field("p.play_summary.assist_2_id"),
        "home_goalie": field("p.play_actions.home_team_goalie"),
        "away_goalie": field("p.play_actions.away_team_goalie"),
        **{c: field(f"p.play_actions.{c}") for c in ON_ICE},
    }
    period = num(field("p.time_interval"))
    game_seconds = (period_seconds * (period - 1) + (period_seconds / 60 - num(field("p.min"))) * 60
                    - num(field("p.sec")))
    out = p.select(
        "game_id", "doc_id", "home_team_id", "away_team_id", "home_team",
        "away_team", F.col("source_pos").cast("int").alias("source_pos"),
        *[field(src).alias(name) for name, src in FLAT_COLUMNS
          if name not in ("period", "home_goalie", "away_goalie")],
        field("p.time_interval").alias("period_text"),
        field("p.created_at_integer").alias("created_epoch"),
        field("p.home_team_score").alias("home_score_text"),
        field("p.away_team_score").alias("away_score_text"),
        first_match("team_instance",
                    lambda t: t["id"] == field("p.team_id"))["abbrev"]
        .alias("event_team"),
        period.try_cast("int").alias("period"),
        game_seconds.try_cast("int").alias("game_seconds"),
        penalty_minutes(field("p.play_summary.penalty_type"), minutes)
        .alias("penalty_minutes"),
        *[c.alias(f"{n}_id") for n, c in ids.items()],
        *[F.try_element_at("names", c).alias(n) for n, c in ids.items()],
    )
    return out


def event_window() -> Window:
    """Event order within a game.

    Seconds ascending with nulls last; at equal seconds Shot and Goal come
    first; remaining ties by source position (Spark sorts are not stable).
    """
    first = F.when(F.coalesce(F.col("play_type").isin(*SHOT_OR_GOAL),
                              F.lit(False)), 0).otherwise(1)
    return Window.partitionBy("game_id").orderBy(
        F.col("game_seconds").asc_nulls_last(), first, F.col("source_pos"))


def ordered_plays(plays: DataFrame, period_seconds: int = PERIOD_SECONDS) -> DataFrame:
    """Add event order, intervals, running scores and the game's clock end.

    ``home_score``/``away_score`` follow the strict rule: a play with unknown
    team or type makes both unknown from there on. ``*_score_skip`` count
    such plays as no goal.
    """
    w = event_window()
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    game = Window.partitionBy("game_id")
    prev = F.lag("game_seconds").over(w)
    seq = F.row_number().over(w)
    is_goal = F.col("play_type") == "Goal"
    home_goal = F.coalesce(is_goal & (F.col("team_id") == F.col("home_team_id")),
                           F.lit(False)).cast("int")
    away_goal = F.coalesce(is_goal & (F.col("team_id") == F.col("away_team_id")),
                           F.lit(False)).cast("int")
    unknown = (F.col("team_id").isNull() | F.col("play_type").isNull()).cast("int")
    home_skip = F.sum(home_goal).over(upto).cast("int")
    away_skip = F.sum(away_goal).over(upto).cast("int")
    poisoned = F.max(unknown).over(upto) == 1
    out = plays.select(
        "*",
        seq.cast("int").alias("event_seq"),
        F.when(seq == 1, 0).otherwise(F.col("game_seconds") - prev)
        .cast("int").alias("event_interval"),
        home_skip.alias("home_score_skip"), away_skip.alias("away_score_skip"),
        F.when(poisoned, None).otherwise(home_skip).alias("home_score"),
        F.when(poisoned, None).otherwise(away_skip).alias("away_score"),
        (F.max("period").over(game) * period_seconds).alias("clock_end"),
    )
    return with_game_date(out)


def kept(plays: DataFrame) -> DataFrame:
    """Plays with a real type (not null, not blank)."""
    return plays.where(kept_type("play_type"))


def with_season(plays: DataFrame, seasons: DataFrame) -> DataFrame:
    """Attach season and phase by sub-season id, and the game's season.

    ``game_season`` is the season label of the game's lowest-position play
    whose sub-season is known. The window has no order, so it reuses the
    sort of the event-order windows instead of sorting the plays again.
    """
    dim = seasons.select(F.col("subseason_id").alias("_sub"), "season", "phase")
    joined = plays.join(dim, plays["subseason_id"] == dim["_sub"], "left").drop("_sub")
    label = F.when(F.col("season").isNotNull(), F.substring("season", 1, 4))
    first_known = F.min_by("season_label", F.when(F.col("season_label").isNotNull(),
                                                   F.col("source_pos")))
    return joined.withColumn("season_label", label).withColumn(
        "game_season", first_known.over(Window.partitionBy("game_id")))


def penalty_detail(plays: DataFrame) -> DataFrame:
    """Penalty plays with their length and detail text.

    The detail is ``<minutes> <infraction> <type>`` with NA for a null part.
    """
    pen = plays.where(F.col("play_type") == "Penalty")
    return pen.select(
        "game_id", "source_pos", "penalty_type", "penalty_minutes",
        detail_text().alias("event_detail"))


def detail_text() -> Column:
    return F.concat_ws(" ", F.col("penalty_minutes").cast("string"),
                       F.coalesce("infraction_type", F.lit("NA")),
                       F.coalesce("penalty_type", F.lit("NA")))


def event_detail() -> Column:
    """The detail text on penalty plays, null on all others."""
    return F.when(F.col("play_type") == "Penalty", detail_text())


CENTRAL_TEAMS = ("VAL",)


def with_game_date(ordered: DataFrame, central_teams=CENTRAL_TEAMS) -> DataFrame:
    """Add ``game_date``: the game's local calendar date on every play.

    The zone is America/Chicago when the home team is one of
    ``central_teams``, else America/Indianapolis. The date is read from the
    play at array position k-1, where k is the event rank of the first play
    with a real type. Two unordered windows over the game reuse the sort of
    the event-order window, so no join back to a per-game table is needed.
    """
    zone = F.when(F.coalesce(F.col("home_team").isin(*central_teams), F.lit(False)),
                  "America/Chicago").otherwise("America/Indianapolis")
    game = Window.partitionBy("game_id")
    k = F.min(F.when(kept_type("play_type"), F.col("event_seq"))).over(game)
    marked = ordered.withColumn("_k", k)
    epoch = F.max(F.when(F.col("source_pos") == F.col("_k") - 1,
                         F.col("created_epoch"))).over(game)
    dated = marked.withColumn("_epoch", epoch)
    return dated.withColumn("game_date", F.to_date(F.from_utc_timestamp(
        F.timestamp_seconds("_epoch"), zone))).drop("_k", "_epoch")


def local_game_date(ordered: DataFrame) -> DataFrame:
    """Per game with plays: its local date (see ``with_game_date``)."""
    return ordered.groupBy("game_id").agg(F.first("game_date").alias("game_date"))
