"""Explicit schemas of the landed tables.

Ids and scores inside documents are text, as the league site sends them; they
are cast on purpose later, never inferred.
"""

from pyspark.sql import types as T

S = T.StringType()

PLAY_SUMMARY = T.StructType([T.StructField(n, S) for n in (
    "x_coord", "y_coord", "loser_id", "goalie_id", "assist_1_id",
    "assist_2_id", "served_by_id", "penalty_type", "infraction_type")])

ON_ICE = [f"plus_player_{i}" for i in range(1, 7)] + \
         [f"minus_player_{i}" for i in range(1, 7)]

PLAY_ACTIONS = T.StructType(
    [T.StructField(n, S) for n in (
        "subseason_id", "away_team_goalie", "home_team_goalie")]
    + [T.StructField(n, S) for n in ON_ICE])

PLAY_FIELDS = [
    T.StructField("game_id", S), T.StructField("play_index", S),
    T.StructField("clock_time", S), T.StructField("min", S),
    T.StructField("sec", S), T.StructField("time_interval", S),
    T.StructField("created_at", S),
    T.StructField("created_at_integer", T.LongType()),
    T.StructField("home_team_score", S), T.StructField("away_team_score", S),
    T.StructField("team_id", S), T.StructField("play_type", S),
    T.StructField("primary_player_id", S),
    T.StructField("play_summary", PLAY_SUMMARY),
    T.StructField("play_actions", PLAY_ACTIONS),
]

PLAY = T.StructType(PLAY_FIELDS)

# One message of the live feed: a play plus its revision and description.
FEED_PAYLOAD = T.StructType(PLAY_FIELDS + [
    T.StructField("revision", T.IntegerType()),
    T.StructField("description", S),
])

TEAM_INSTANCE = T.StructType([T.StructField(n, S) for n in (
    "id", "abbrev", "roster_id")])

ROSTER_PLAYER = T.StructType([T.StructField(n, S) for n in (
    "id", "first_name", "last_name", "position", "roster_id", "roster_type",
    "status")])

GAME = T.StructType([T.StructField("home_team", S),
                     T.StructField("away_team", S)])

# The document body as the site serves it.
GAME_DOCUMENT = T.StructType([
    T.StructField("game", GAME),
    T.StructField("team_instance", T.ArrayType(TEAM_INSTANCE)),
    T.StructField("roster_player", T.ArrayType(ROSTER_PLAYER)),
    T.StructField("plays", T.ArrayType(PLAY)),
])

# A landed document: the body plus landing metadata.
GAME_DOCS = T.StructType([
    T.StructField("doc_id", T.LongType()),
    T.StructField("game_id", S),
    T.StructField("source_url", S),
    T.StructField("landed_at", T.TimestampType()),
] + GAME_DOCUMENT.fields)

LEAGUE_SEASONS = T.StructType([T.StructField(n, S) for n in (
    "subseason_id", "season", "league_id", "phase")])

SEASON_TEAMS = T.StructType([
    T.StructField("season", S), T.StructField("team", S),
    T.StructField("team_id", T.LongType())])

PLAY_FEED = T.StructType([
    T.StructField("msg_id", T.LongType()), T.StructField("game_id", S),
    T.StructField("seq", T.LongType()),
    T.StructField("sent_at", T.TimestampType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("payload", S)])

SCHEDULE_PAGES = T.StructType([
    T.StructField("page_id", T.LongType()), T.StructField("url", S),
    T.StructField("kind", S), T.StructField("fetched_at", T.TimestampType()),
    T.StructField("http_status", T.IntegerType()), T.StructField("html", S)])

TABLE_SCHEMAS = {
    "game_docs": GAME_DOCS,
    "league_seasons": LEAGUE_SEASONS,
    "season_teams": SEASON_TEAMS,
    "play_feed": PLAY_FEED,
    "schedule_pages": SCHEDULE_PAGES,
}
