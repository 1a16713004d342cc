"""Play-by-play analytics for team sports on Spark.

The library turns landed game documents, a live play feed and schedule pages
into an ordered, enriched play-by-play table and rolls it up to player-game,
team-game and season tables. Every job is a Spark DataFrame plan keyed by
``game_id``; nothing is collected to the driver.
"""

from rinkflow.session import build_session, scratch_root

__all__ = ["build_session", "scratch_root"]
