"""Builders of small hand-made game documents for tests.

Every id, name and time below is made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from rinkflow.sources.schemas import GAME_DOCS, LEAGUE_SEASONS

HOME, AWAY = "100", "200"
SUBSEASON = "9001"


def play(t: int | None, ptype: str | None, team: str | None = HOME, *, period: int | None = None,
         penalty: str | None = None, home_goalie: str | None = "g1", away_goalie: str | None = "g2",
         x: str | None = None, y: str | None = None, player: str | None = "p1",
         assist1: str | None = None, assist2: str | None = None, goalie: str | None = None,
         plus: list[str] | None = None, minus: list[str] | None = None,
         epoch: int | None = 1509854400, index: str | None = None) -> dict:
    """One play at elapsed second ``t`` (clock derived from it)."""
    if t is None:
        per, mm, ss = (str(period) if period else None), None, None
    else:
        per_n = period or (t // 1200 + 1)
        left = 1200 * per_n - t
        per, mm, ss = str(per_n), str(left // 60), str(left % 60)
    plus = (plus or []) + [None] * 6
    minus = (minus or []) + [None] * 6
    actions = {"subseason_id": SUBSEASON, "home_team_goalie": home_goalie,
               "away_team_goalie": away_goalie}
    actions.update({f"plus_player_{i + 1}": plus[i] for i in range(6)})
    actions.update({f"minus_player_{i + 1}": minus[i] for i in range(6)})
    return {
        "game_id": None, "play_index": index, "clock_time": None, "min": mm, "sec": ss,
        "time_interval": per, "created_at": None, "created_at_integer": epoch,
        "home_team_score": None, "away_team_score": None, "team_id": team,
        "play_type": ptype, "primary_player_id": player,
        "play_summary": {"x_coord": x, "y_coord": y, "loser_id": None, "goalie_id": goalie,
                         "assist_1_id": assist1, "assist_2_id": assist2,
                         "served_by_id": None, "penalty_type": penalty,
                         "infraction_type": "Tripping" if penalty else None},
        "play_actions": actions,
    }


ROSTER = [
    {"id": "p1", "first_name": "Ann", "last_name": "One", "position": "F", "roster_id": "r1",
     "roster_type": "player", "status": "active"},
    {"id": "p2", "first_name": "Bea", "last_name": "Two", "position": "D", "roster_id": "r2",
     "roster_type": "player", "status": "active"},
    {"id": "g1", "first_name": "Cal", "last_name": "Keeper", "position": "G", "roster_id": "r1",
     "roster_type": "player", "status": "active"},
    {"id": "g2", "first_name": "Dee", "last_name": None, "position": "G", "roster_id": "r2",
     "roster_type": "player", "status": "active"},
    {"id": "p1", "first_name": "Second", "last_name": "Listing", "position": "F", "roster_id": "r1",
     "roster_type": "player", "status": "active"},
]


def doc(plays: list[dict] | None, game_id: str = "10000001", doc_id: int = 1,
        home_abbrev: str = "HOM", away_abbrev: str = "AWY",
        landed: dt.datetime = dt.datetime(2018, 1, 1, tzinfo=dt.timezone.utc)) -> dict:
    return {
        "doc_id": doc_id, "game_id": game_id, "source_url": "made-up", "landed_at": landed,
        "game": {"home_team": HOME, "away_team": AWAY},
        "team_instance": [{"id": HOME, "abbrev": home_abbrev, "roster_id": "r1"},
                          {"id": AWAY, "abbrev": away_abbrev, "roster_id": "r2"}],
        "roster_player": ROSTER,
        "plays": plays,
    }


def docs_frame(spark: SparkSession, documents: list[dict]) -> DataFrame:
    return spark.createDataFrame(documents, GAME_DOCS)


def seasons_frame(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([(SUBSEASON, "20172018", "1", "regular")], LEAGUE_SEASONS)


class FrameTables:
    """Stands in for ``Tables`` with in-memory frames."""

    def __init__(self, spark: SparkSession, documents: list[dict]):
        self.spark = spark
        self.game_docs = docs_frame(spark, documents)
        self.league_seasons = seasons_frame(spark)
