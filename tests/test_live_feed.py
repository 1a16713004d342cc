"""Reading feed payloads, and power plays that follow late and corrected plays.

All messages here are made up for the tests, the broken ones on purpose.
"""

from __future__ import annotations

import datetime as dt
import json
import tempfile

import pytest

from rinkflow import jobs
from rinkflow.sources.schemas import PLAY_FEED, TABLE_SCHEMAS
from rinkflow.streaming.power_plays import read_power_plays, run_power_plays

START = dt.datetime(2018, 1, 1, 20, tzinfo=dt.timezone.utc)


def message(msg_id: int, payload: str | dict, minute: int = 0, game: str = "10000001") -> tuple:
    sent = START + dt.timedelta(minutes=minute)
    return msg_id, game, msg_id, sent, sent, payload if isinstance(payload, str) else json.dumps(payload)


def sent(msg_id: int, index: int, kind: str, team: str | None, second: int, revision: int = 1, penalty: str | None = None,
         game: str = "10000001") -> tuple:
    left = 1200 - second
    return message(msg_id, {"play_index": str(index), "play_type": kind, "team_id": team, "time_interval": "1", "min": str(left // 60),
                            "sec": str(left % 60), "revision": revision, "play_summary": {"penalty_type": penalty}}, msg_id, game)


def test_power_plays_follow_late_plays_corrections_and_restarts(spark):
    base = tempfile.mkdtemp(prefix="power-")
    source, out, checkpoint = f"{base}/in", f"{base}/out", f"{base}/checkpoint"

    def follow(number: int, rows: list[tuple]) -> list[tuple]:
        spark.createDataFrame(rows, PLAY_FEED).coalesce(1).write.parquet(f"{source}/part-{number}")
        run_power_plays(spark, f"{source}/*", out, checkpoint, files_per_trigger=1)
        return sorted(map(tuple, read_power_plays(spark, out).collect()))

    first = [sent(1, 1, "Penalty", "A", 100, penalty="Minor"), sent(2, 2, "Shot", "B", 150), sent(3, 3, "Goal", "B", 220), sent(3, 3, "Goal", "B", 220)]
    game = "10000001"
    assert follow(1, first) == [(game, "A", 101, 220, 2, 1, 0)]
    # A penalty sent late prolongs the power play; one against the other side at once ends it for a while.
    late = [sent(4, 4, "Penalty", "A", 200, penalty="Minor"), sent(5, 5, "Goal", "A", 250), sent(6, 1, "Shot", "C", 5, game="10000002")]
    assert follow(2, late) == [(game, "A", 101, 320, 2, 1, 1)]
    assert follow(3, [sent(7, 6, "Penalty", "B", 120, penalty="Minor"), sent(8, 3, "Shot", "B", 220, revision=2)]) == [
        (game, "A", 101, 120, 0, 0, 0), (game, "A", 201, 220, 1, 0, 0), (game, "A", 241, 320, 0, 0, 1)]
    # A correction takes the penalties back, and a third team makes the game unreadable.
    assert follow(4, [sent(9, k, "Shot", "A", 1, revision=3) for k in (1, 4, 6)]) == []
    assert follow(5, [sent(20, 9, "Penalty", "A", 10, penalty="Major"), sent(21, 10, "Hit", "C", 9)]) == []


@pytest.mark.parametrize(("job", "rows"), [
    (jobs.feed_parse_quarantine, 8), (jobs.feed_play_state, 8), (jobs.live_play_by_play, 8), (jobs.live_power_plays, 4)])
def test_a_feed_stored_in_several_files_is_followed_whole(spark, job, rows):
    root = tempfile.mkdtemp(prefix="feed-")
    plays = [play for k in range(4) for play in (
        sent(2 * k, 1, "Penalty", "A", 100, penalty="Minor", game=f"1000000{k}"), sent(2 * k + 1, 2, "Shot", "B", 150, game=f"1000000{k}"))]
    spark.createDataFrame(plays, PLAY_FEED).repartition(3).write.parquet(f"{root}/play_feed.parquet")
    for table in ("game_docs", "league_seasons"):
        spark.createDataFrame([], TABLE_SCHEMAS[table]).write.parquet(f"{root}/{table}.parquet")
    assert job(spark, root).count() == rows
