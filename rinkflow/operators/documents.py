"""Game documents: current versions, side tables and plays.

A game can be landed several times; the current document is the one with the
latest ``landed_at`` (ties to the highest ``doc_id``). Picking it is the one
shuffle on ``game_id``; everything that follows per game (exploding plays,
lookups inside the same document, event-order windows) reuses that
partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rinkflow.functions.columns import DECIMAL_TEXT, first_match, full_name
from rinkflow.sources.schemas import PLAY


def current_order():
    """Latest landed first; ties to the highest doc_id."""
    return (F.col("landed_at").desc(), F.col("doc_id").desc())


def current_documents(docs: DataFrame) -> DataFrame:
    """One row per game_id: its latest landed document."""
    w = Window.partitionBy("game_id").orderBy(*current_order())
    return (docs.withColumn("_rank", F.row_number().over(w))
            .where("_rank = 1").drop("_rank"))


def with_season_label(docs: DataFrame, seasons: DataFrame, column: str) -> DataFrame:
    """Add the season label of each document's first play with a known sub-season; null if none."""
    labels = seasons.agg(F.map_from_entries(F.collect_list(F.struct(
        "subseason_id", F.substring("season", 1, 4)))).alias("_labels"))
    # The season table has a few rows per year; each document looks its plays up in it.
    known = F.transform("plays.play_actions.subseason_id", lambda i: F.try_element_at("_labels", i))
    first = F.get(F.filter(known, lambda label: label.isNotNull()), 0)
    return docs.join(F.broadcast(labels)).withColumn(column, first).drop("_labels")


def document_versions(docs: DataFrame) -> DataFrame:
    """Per game: the current document's metadata and the number of versions."""
    w = Window.partitionBy("game_id")
    ranked = docs.withColumn("versions", F.count(F.lit(1)).over(w)).withColumn(
        "_rank", F.row_number().over(w.orderBy(*current_order())))
    return ranked.where("_rank = 1").drop("_rank")


def land_summary(versions: DataFrame) -> DataFrame:
    """Per game of ``document_versions``: current doc, versions, play count and team ids."""
    n = F.greatest(F.coalesce(F.size("plays"), F.lit(0)), F.lit(0)).cast("int")
    return versions.select(
        "game_id", "doc_id", "landed_at",
        F.col("versions").cast("bigint").alias("versions"),
        n.alias("n_plays"),
        F.col("game.home_team").alias("home_team_id"),
        F.col("game.away_team").alias("away_team_id"),
        (n > 0).alias("has_plays"))


def games_without_plays(current: DataFrame) -> DataFrame:
    """Games whose current document has a null or empty plays array."""
    return (current.where(F.col("plays").isNull() | (F.size("plays") == 0))
            .select("game_id", "doc_id",
                    F.col("plays").isNull().alias("plays_null"),
                    F.col("game.home_team").alias("home_team_id"),
                    F.col("game.away_team").alias("away_team_id")))


def with_document_lookups(current: DataFrame) -> DataFrame:
    """Add per-document lookup columns used by every play of the game.

    ``names`` maps each distinct non-blank roster id to the full name of its
    first roster element; home/away abbreviations come from the first
    team_instance element with the matching id. Built once per document, so
    the per-play lookups are map probes rather than joins.
    """
    ids = F.array_distinct(F.filter(
        F.transform("roster_player", lambda r: r["id"]),
        lambda i: i.isNotNull() & (i != "")))
    names = F.map_from_arrays(ids, F.transform(ids, lambda i: full_name(
        first_match("roster_player", lambda r: r["id"] == i)["first_name"],
        first_match("roster_player", lambda r: r["id"] == i)["last_name"])))
    home_id = F.col("game.home_team")
    away_id = F.col("game.away_team")
    return current.select(
        "*",
        home_id.alias("home_team_id"), away_id.alias("away_team_id"),
        first_match("team_instance", lambda t: t["id"] == home_id)["abbrev"]
        .alias("home_team"),
        first_match("team_instance", lambda t: t["id"] == away_id)["abbrev"]
        .alias("away_team"),
        F.when(F.col("roster_player").isNull(), F.create_map())
        .otherwise(names).alias("names"))


def _leaf_paths(schema: T.StructType, prefix: str):
    for f in schema.fields:
        path = f"{prefix}.{f.name}"
        if isinstance(f.dataType, T.StructType):
            yield from _leaf_paths(f.dataType, path)
        else:
            yield path


# Every leaf field of a play as a path below the play struct ``p``.
PLAY_PATHS = list(_leaf_paths(PLAY, "p"))


def _array_column(path: str) -> str:
    return "plays__" + path[2:].replace(".", "__")


def split_plays(docs: DataFrame) -> DataFrame:
    """Replace the plays array by one array per play field.

    ``plays.<field>`` reads one field of every play, which the Parquet reader
    can prune on its own; kept as separate columns, the fields a job never
    uses are dropped by the optimizer from the scan and from the shuffle on
    ``game_id``, which a whole plays array would carry in full.
    """
    others = [c for c in docs.columns if c != "plays"]
    return docs.select(*others, *[F.col("plays" + path[1:]).alias(_array_column(path))
                                  for path in PLAY_PATHS])


def explode_split_plays(docs: DataFrame, keep) -> DataFrame:
    """One row per play of ``split_plays`` documents.

    Each play field becomes its own column named by its path (``p.min``,
    ``p.play_summary.x_coord``; read them with ``split_field``): the element
    at the play's position in that field's array. Fields nobody reads are
    never materialised.
    """
    driver = _array_column("p.play_type")
    rows = docs.select(*keep, *[_array_column(path) for path in PLAY_PATHS],
                       F.posexplode(driver).alias("source_pos", "_play_type"))
    at = F.col("source_pos") + 1
    return rows.select(*keep, "source_pos",
                       *[F.try_element_at(_array_column(path), at).alias(path)
                         for path in PLAY_PATHS])


def split_field(path: str) -> Column:
    """A play field of ``explode_split_plays`` rows by its path (``p.min``)."""
    return F.col(f"`{path}`")


def explode_plays(current: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per play of each document, with its 0-based array position."""
    return current.select(
        "game_id", *keep,
        F.posexplode("plays").alias("source_pos", "p"))


FLAT_COLUMNS = [
    ("play_index", "p.play_index"), ("min", "p.min"), ("sec", "p.sec"),
    ("period", "p.time_interval"), ("team_id", "p.team_id"),
    ("play_type", "p.play_type"),
    ("primary_player_id", "p.primary_player_id"),
    ("x_raw", "p.play_summary.x_coord"), ("y_raw", "p.play_summary.y_coord"),
    ("loser_id", "p.play_summary.loser_id"),
    ("goalie_id", "p.play_summary.goalie_id"),
    ("assist_1_id", "p.play_summary.assist_1_id"),
    ("assist_2_id", "p.play_summary.assist_2_id"),
    ("served_by_id", "p.play_summary.served_by_id"),
    ("penalty_type", "p.play_summary.penalty_type"),
    ("infraction_type", "p.play_summary.infraction_type"),
    ("subseason_id", "p.play_actions.subseason_id"),
    ("home_goalie", "p.play_actions.home_team_goalie"),
    ("away_goalie", "p.play_actions.away_team_goalie"),
]


def _exploded(current: DataFrame):
    """Plays of whole or split documents, and how to read a play field."""
    if "plays" in current.columns:
        return explode_plays(current), F.col
    return explode_split_plays(current, ["game_id"]), split_field


def flatten_plays(current: DataFrame) -> DataFrame:
    """The plays of current documents as flat text columns."""
    plays, field = _exploded(current)
    return plays.select(
        "game_id", F.col("source_pos").cast("int").alias("source_pos"),
        *[field(src).alias(name) for name, src in FLAT_COLUMNS],
        field("p.created_at_integer").alias("created_epoch"))


def game_teams(current: DataFrame) -> DataFrame:
    """The team_instance elements of each current document, with side."""
    t = current.select("game_id", "game", F.explode("team_instance").alias("t"))
    tid = F.col("t.id")
    return t.select(
        "game_id", tid.alias("team_id"), F.col("t.abbrev").alias("abbrev"),
        F.col("t.roster_id").alias("roster_id"),
        F.when(tid == F.col("game.home_team"), "home")
        .when(tid == F.col("game.away_team"), "away").alias("side"))


def game_rosters(current: DataFrame) -> DataFrame:
    """Dressed players of each current document with name, position, team.

    The team is the abbreviation of the first team_instance element sharing
    the player's roster_id; null when none matches or matches disagree.
    """
    r = current.select("game_id", "team_instance",
                       F.posexplode("roster_player").alias("source_pos", "r"))
    r = r.where(F.col("r.roster_type") == "player")
    matches = F.filter("team_instance",
                       lambda t: t["roster_id"] == F.col("r.roster_id"))
    abbrevs = F.transform(matches, lambda t: t["abbrev"])
    team = F.when(F.size(F.array_distinct(abbrevs)) <= 1,
                  F.try_element_at(abbrevs, F.lit(1)))
    return r.select(
        "game_id", F.col("source_pos").cast("int").alias("source_pos"),
        F.col("r.id").alias("player_id"),
        full_name(F.col("r.first_name"), F.col("r.last_name"))
        .alias("player_name"),
        F.col("r.position").alias("position"),
        F.col("r.status").alias("status"), team.alias("team"))


def roster_latest(docs: DataFrame) -> DataFrame:
    """One row per player id from the most recently landed listing.

    Reads every version of every document; ``games`` counts the distinct
    games whose documents list the player.
    """
    r = docs.select("game_id", "doc_id", "landed_at",
                    F.posexplode("roster_player").alias("pos", "r"))
    r = r.where(F.col("r.roster_type") == "player").select(
        "game_id", "doc_id", "landed_at", "pos",
        F.col("r.id").alias("player_id"),
        full_name(F.col("r.first_name"), F.col("r.last_name"))
        .alias("player_name"),
        F.col("r.position").alias("position"))
    order = F.struct(F.col("landed_at"), F.col("doc_id"), -F.col("pos"))
    return r.groupBy("player_id").agg(
        F.max_by(F.struct("player_name", "position", "game_id", "landed_at"),
                 order).alias("w"),
        F.count_distinct("game_id").alias("games")).select(
        "player_id", "w.player_name", "w.position",
        F.col("w.game_id").alias("last_game_id"),
        F.col("w.landed_at").alias("last_seen"), "games")


def active_roster(current: DataFrame, season_teams: DataFrame) -> DataFrame:
    """Per season and active player: latest name, position and team, and games listed.

    The season of a game is that of its home team's id. Players are told apart by
    id; of several listings the one landed last counts, then the highest doc_id,
    then the first in the roster.
    """
    owners = season_teams.select("season", F.col("team_id").cast("string").alias("_home")).distinct()
    listed = game_rosters(current).where("status = 'active' and player_id is not null")
    games = current.select("game_id", "doc_id", "landed_at", F.col("game.home_team").alias("_home")).join(owners, "_home")
    order = F.struct("landed_at", "doc_id", -F.col("source_pos"))
    return listed.join(games, "game_id").groupBy("season", "player_id").agg(
        F.max_by(F.struct("player_name", "position", "team"), order).alias("w"),
        F.count_distinct("game_id").alias("games")).select(
        "season", "player_id", "w.player_name", "w.position", "w.team", "games")


AUDIT_FIELDS = [
    ("min", "p.min"), ("sec", "p.sec"), ("time_interval", "p.time_interval"),
    ("play_summary.x_coord", "p.play_summary.x_coord"),
    ("play_summary.y_coord", "p.play_summary.y_coord"),
    ("home_team_score", "p.home_team_score"),
    ("away_team_score", "p.away_team_score"),
]

def numeric_text_audit(current: DataFrame) -> DataFrame:
    """Per game and field: present values that do not read as numbers."""
    plays, field = _exploded(current)
    cells = plays.select(
        "game_id", "source_pos",
        F.explode(F.array(*[F.struct(F.lit(name).alias("field"),
                                     field(src).alias("value"))
                            for name, src in AUDIT_FIELDS])).alias("c"))
    value = F.col("c.value")
    bad = cells.where(value.isNotNull()
                      & ~F.trim(value).rlike(DECIMAL_TEXT))
    return bad.groupBy("game_id", F.col("c.field").alias("field")).agg(
        F.count(F.lit(1)).alias("bad"),
        F.min_by("c.value", "source_pos").alias("sample"))


def no_plays_reason(current: DataFrame) -> DataFrame:
    """Quarantine rows: current documents without plays and why."""
    return current.where(F.coalesce(F.size("plays"), F.lit(0)) <= 0).select(
        "game_id", "doc_id", "landed_at",
        F.when(F.col("plays").isNull(), "plays array is null")
        .otherwise("plays array is empty").alias("reason"))


def document_changes(docs: DataFrame) -> DataFrame:
    """Per re-landed document: what changed against the version before it.

    Plays are equal when all their fields are; each pairs with at most one equal
    play of the other version, wherever it stands in the array. A null plays
    array counts as empty.
    """
    w = Window.partitionBy("game_id").orderBy("landed_at", "doc_id")
    versions = (docs.select("game_id", "doc_id", "landed_at", F.lag("doc_id").over(w).alias("prev_doc_id"),
                            F.lead("doc_id").over(w).alias("_next"))
                .where("prev_doc_id is not null or _next is not null"))
    # A play counts for its own version and against the one that follows, so
    # the sums of equal plays are what the pairing leaves over.
    listed = (docs.select("doc_id", F.explode("plays").alias("play"))
              .join(versions.select("doc_id", "prev_doc_id", "_next"), "doc_id"))
    sides = F.array(F.struct(F.when(F.col("prev_doc_id").isNotNull(), F.col("doc_id")).alias("doc_id"),
                             F.lit(1).alias("n")),
                    F.struct(F.col("_next").alias("doc_id"), F.lit(-1).alias("n")))
    left_over = (listed.select("play", F.explode(sides).alias("side")).where("side.doc_id is not null")
                 .groupBy("side.doc_id", "play")
                 .agg(F.sum("side.n").alias("n"), F.count_if(F.col("side.n") > 0).alias("now"),
                      F.count_if(F.col("side.n") < 0).alias("before")))
    goal = F.col("play.play_type") == "Goal"
    counted = left_over.groupBy("doc_id").agg(
        F.sum(F.greatest("n", F.lit(0))).alias("plays_added"),
        F.sum(F.greatest(-F.col("n"), F.lit(0))).alias("plays_removed"),
        F.sum(F.when(goal, F.col("before"))).alias("goals_before"),
        F.sum(F.when(goal, F.col("now"))).alias("goals_after"))
    counts = ("plays_added", "plays_removed", "goals_before", "goals_after")
    return (versions.where("prev_doc_id is not null").join(counted, "doc_id", "left")
            .select("game_id", "doc_id", "prev_doc_id", "landed_at",
                    *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in counts]))
