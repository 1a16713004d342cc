"""The shared game plan: current documents to enriched, ordered plays.

``GamePlan`` builds each stage once per set of tables and hands the same
DataFrame to every roll-up, so one query plan contains one scan of the
documents and one exchange on ``game_id``:

    game_docs -> current version per game (row_number, exchange on game_id)
              -> posexplode plays + in-document lookups (no join)
              -> event-order windows (same partitioning)
              -> penalty sweep line (same partitioning)
              -> roll-ups grouped by keys that start with game_id
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rinkflow.functions.columns import kept_type
from rinkflow.operators import documents, plays, strength
from rinkflow.sources.tables import Tables

# A document's plays take about a megabyte while they are sorted.
DOCUMENTS_PER_TASK = 200

# What event order, skaters and seasons are found from.
READ_BY_STEPS = ["game_id", "source_pos", "play_type", "game_seconds", "period", "team_id", "home_team_id",
                 "away_team_id", "home_team", "created_epoch", "penalty_minutes", "penalty_type",
                 "infraction_type", "home_goalie_id", "away_goalie_id", "subseason_id"]


class GamePlan:
    """Stages of the play-by-play build over one set of landed tables."""

    def __init__(self, tables: Tables, release_on_goal: bool = False,
                 period_seconds: int = plays.PERIOD_SECONDS,
                 penalty_minutes: dict[str, int] | None = None):
        """``release_on_goal`` ends a penalty at a goal against the side;
        ``period_seconds`` is the length every period's clock counts down
        from; ``penalty_minutes`` maps penalty types to their length."""
        self.tables = tables
        self.release_on_goal = release_on_goal
        self.period_seconds = period_seconds
        self.penalty_minutes = penalty_minutes

    def store(self, folder: str) -> GamePlan:
        """Write the enriched plays once; every later stage of this plan reads them back.

        The number of tasks follows the number of documents, so that what a task
        sorts stays the same however many there are.
        """
        enriched = self.enriched(self.tables.game_docs.count() // DOCUMENTS_PER_TASK + 1)
        enriched.write.parquet(folder)
        back = enriched.sparkSession.read.schema(enriched.schema).parquet(folder)
        self.seasoned = self.simple = back
        return self

    def enriched(self, tasks: int) -> DataFrame:
        """The rows of ``seasoned`` with all their columns, built by a number of tasks.

        Columns that no step between reads are carried through the sorts and windows
        as one, which copies a row several times faster than column by column.
        """
        build = GamePlan(self.tables, self.release_on_goal, self.period_seconds, self.penalty_minutes)
        split = documents.split_plays(self.tables.game_docs)
        build.current_split = documents.current_documents(split.repartition(tasks, "game_id"))
        carried = [c for c in build.frame.columns if c not in READ_BY_STEPS]
        build.frame = build.frame.select(*READ_BY_STEPS, F.struct(*carried).alias("_carried"))
        return build.seasoned.select("*", "_carried.*").drop("_carried")

    @cached_property
    def current(self) -> DataFrame:
        return documents.current_documents(self.tables.game_docs)

    @cached_property
    def current_split(self) -> DataFrame:
        """Current documents with plays split by field (unused fields are pruned)."""
        return documents.current_documents(documents.split_plays(self.tables.game_docs))

    @cached_property
    def frame(self) -> DataFrame:
        return plays.play_frame(self.current_split, self.period_seconds, self.penalty_minutes)

    @cached_property
    def ordered(self) -> DataFrame:
        return plays.ordered_plays(self.frame, self.period_seconds)

    @cached_property
    def with_strength(self) -> DataFrame:
        s = strength.skater_strength(self.ordered, self.release_on_goal)
        return s.withColumn("event_detail", plays.event_detail())

    @cached_property
    def seasoned(self) -> DataFrame:
        """All plays with strength, season of the play and of the game."""
        return plays.with_season(self.with_strength, self.tables.league_seasons)

    @cached_property
    def simple(self) -> DataFrame:
        """All plays with the seasons but without skaters, which spares the penalty sweep."""
        plain = self.ordered.withColumn("event_detail", plays.event_detail())
        return plays.with_season(plain, self.tables.league_seasons)

    @cached_property
    def simple_kept(self) -> DataFrame:
        """Plays with a real type, without skaters."""
        return self.simple.where(kept_type("play_type"))

    @cached_property
    def kept(self) -> DataFrame:
        """Plays with a real type, after all order-dependent columns."""
        return self.seasoned.where(kept_type("play_type"))

    @cached_property
    def rosters(self) -> DataFrame:
        return documents.game_rosters(self.current)

    @cached_property
    def game_seasons(self) -> DataFrame:
        """Per game with plays: its season label."""
        return self.simple.groupBy("game_id").agg(
            F.first("game_season", ignorenulls=True).alias("season"))
