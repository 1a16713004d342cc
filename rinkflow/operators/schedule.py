"""Schedule pages: game ids from links, crawl frontier and fetch lists.

Ids are pulled from page text with ``regexp_extract_all`` on the executors;
the pages themselves are never gathered on the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


# A game link: exactly eight digits between "/" and "?".
GAME_LINK = r"(?<=/)\d{8}(?=\?)"

DAY_SCHEDULE_URL = "https://www.league.example/schedule/day/league_instance/"
TEAM_SCHEDULE_URL = "https://www.league.example/schedule/team_instance/"
DOCUMENT_URL = "https://stats.league.example/game/get_play_by_plays?id="


def subseason_of(url: str = "url"):
    return F.regexp_extract(F.col(url), r"[?&]subseason=([^&#]*)", 1)


def page_game_ids(pages: DataFrame, pattern: str = GAME_LINK) -> DataFrame:
    """Per page and game id: number of links to that game on the page."""
    ids = pages.select("page_id", F.explode(
        F.regexp_extract_all("html", F.lit(pattern), 0)).alias("game_id"))
    return ids.groupBy("page_id", "game_id").agg(F.count(F.lit(1)).alias("n"))


def scheduled_games(pages: DataFrame, seasons: DataFrame, pattern: str = GAME_LINK) -> DataFrame:
    """Per season: the distinct game ids on its team schedule pages.

    ``pages`` counts distinct page urls listing the id, so refetches of a
    url count once.
    """
    subs = seasons.select("season", F.col("subseason_id").alias("_sub")).distinct()
    team = pages.where((F.col("kind") == "team") & (F.col("http_status") == 200))
    ids = team.join(subs, subseason_of() == F.col("_sub")).select("season", "url", F.explode(
        F.regexp_extract_all("html", F.lit(pattern), 0)).alias("game_id"))
    return ids.groupBy("season", "game_id").agg(F.count_distinct("url").alias("pages"))


def season_schedule_ids(pages: DataFrame, seasons: DataFrame, season: str | None = None,
                        pattern: str = GAME_LINK) -> DataFrame:
    """The scheduled games of all seasons, or of one; an unknown season gives no rows."""
    if season is not None:
        seasons = seasons.where(F.col("season") == season)
    return scheduled_games(pages, seasons, pattern)


def day_schedule_ids(pages: DataFrame, league_id: str | None = None, year: int | None = None,
                     month: int | None = None, day: int | None = None, pattern: str = GAME_LINK) -> DataFrame:
    """Per day page: its game ids in page order, duplicates kept.

    Of several fetches of a page, the latest (ties to highest page_id). By
    default all pages; each argument keeps those that agree with it.
    """
    path = r"^[a-z]+://[^/]*/schedule/day/league_instance/([^/?#]+)/(\d{4})/(\d{1,2})/(\d{1,2})(?:[?#]|$)"
    part = lambda k: F.regexp_extract("url", path, k)
    number = lambda k: F.when(part(k) != "", part(k)).cast("int")
    found = pages.where((F.col("kind") == "day") & (F.col("http_status") == 200) & F.col("url").rlike(path)).select(
        part(1).alias("league_id"), number(2).alias("year"), number(3).alias("month"), number(4).alias("day"),
        "html", "fetched_at", "page_id")
    for name, value in (("league_id", league_id), ("year", year), ("month", month), ("day", day)):
        if value is not None:
            found = found.where(F.col(name) == value)
    latest = found.groupBy("league_id", "year", "month", "day").agg(
        F.max_by("html", F.struct("fetched_at", "page_id")).alias("html"))
    return latest.select("league_id", "year", "month", "day", F.posexplode(
        F.regexp_extract_all("html", F.lit(pattern), 0)).alias("pos", "game_id")) \
        .withColumn("pos", (F.col("pos") + 1).cast("int"))


def schedule_crawl_frontier(teams: DataFrame, seasons: DataFrame) -> DataFrame:
    """Team schedule URLs for every season team and regular sub-season."""
    regular = seasons.where(F.col("phase") == "regular").select(
        "season", "subseason_id")
    j = teams.join(regular, "season")
    return j.select(
        "season", "team", "team_id", "subseason_id",
        F.concat(F.lit(TEAM_SCHEDULE_URL), F.col("team_id").cast("string"),
                 F.lit("?subseason="), F.col("subseason_id")).alias("url"))


def day_crawl_frontier(seasons: DataFrame, pages: DataFrame) -> DataFrame:
    """Day schedule URLs of every season that no fetch has brought yet.

    A season runs from 1 October of its first year to 31 March of its second;
    only regular sub-seasons have day pages. A URL that only ever failed stays.
    """
    regular = seasons.where((F.col("phase") == "regular") & F.col("season").rlike("^[0-9]{8}$"))
    start = F.make_date(F.substring("season", 1, 4).cast("int"), F.lit(10), F.lit(1))
    end = F.make_date(F.substring("season", 5, 4).cast("int"), F.lit(3), F.lit(31))
    days = regular.where(start <= end).select("season", "league_id", "subseason_id", F.explode(F.sequence(start, end)).alias("day"))
    urls = days.select("season", "day", F.concat(
        F.lit(DAY_SCHEDULE_URL), "league_id", F.date_format("day", "/y/M/d"),
        F.lit("?subseason="), "subseason_id").alias("url"))
    fetched = pages.where("http_status = 200").select("url")
    return urls.join(fetched, "url", "left_anti").select("season", "day", "url").dropDuplicates(["url"])


def team_schedules(pages: DataFrame, teams: DataFrame, seasons: DataFrame, season: str | None = None,
                   only: list[str] | None = None, pattern: str = GAME_LINK) -> DataFrame:
    """Per season, team and game: when the team's own schedule pages listed the game.

    A page belongs to the team whose id its URL names, if its sub-season is one
    of that team's season. By default all seasons and teams.
    """
    if season is not None:
        teams = teams.where(F.col("season") == season)
    if only is not None:
        teams = teams.where(F.col("team").isin(*only))
    owner = teams.select("season", "team", F.col("team_id").cast("string").alias("_team")).distinct().join(
        seasons.select("season", F.col("subseason_id").alias("_sub")).distinct(), "season")
    listed = pages.where("kind = 'team' and http_status = 200").select(
        "fetched_at", F.regexp_extract("url", r"/schedule/team_instance/([0-9]+)", 1).alias("_team"),
        subseason_of().alias("_sub"),
        F.explode(F.array_distinct(F.regexp_extract_all("html", F.lit(pattern), 0))).alias("game_id"))
    return listed.join(owner, ["_team", "_sub"]).groupBy("season", "team", "game_id").agg(
        F.min("fetched_at").alias("first_fetched"), F.max("fetched_at").alias("last_fetched"))


def failed_page_fetches(pages: DataFrame) -> DataFrame:
    """Urls whose latest fetch did not return status 200."""
    g = pages.groupBy("url").agg(
        F.max_by(F.struct("kind", "http_status", "fetched_at"),
                 F.struct("fetched_at", "page_id")).alias("last"),
        F.count(F.lit(1)).alias("attempts"),
        F.max((F.col("http_status") == 200).cast("int")).alias("_ok"))
    return g.where(F.col("last.http_status") != 200).select(
        "url", F.col("last.kind").alias("kind"),
        F.col("last.http_status").alias("last_status"),
        F.col("last.fetched_at").alias("last_fetched"), "attempts",
        (F.col("_ok") == 1).alias("ever_ok"))


def unlanded_scheduled_games(pages: DataFrame, docs: DataFrame,
                             pattern: str = GAME_LINK) -> DataFrame:
    """Ids on good schedule pages without any landed document."""
    ok = pages.where(F.col("http_status") == 200)
    ids = ok.select("page_id", "fetched_at", F.explode(
        F.regexp_extract_all("html", F.lit(pattern), 0)).alias("game_id"))
    seen = ids.groupBy("game_id").agg(
        F.min("fetched_at").alias("first_seen"),
        F.count_distinct("page_id").alias("pages"))
    landed = docs.select("game_id").distinct()
    return seen.join(landed, "game_id", "left_anti")


def document_fetch_list(pages: DataFrame, seasons: DataFrame, docs: DataFrame,
                        season: str | None = None) -> DataFrame:
    """Scheduled games of all seasons, or of one, not landed yet, with the URL to fetch."""
    ids = season_schedule_ids(pages, seasons, season).select("season", "game_id")
    landed = docs.select("game_id").distinct()
    missing = ids.join(landed, "game_id", "left_anti")
    return missing.select("season", "game_id", F.concat(F.lit(DOCUMENT_URL), "game_id").alias("url"))
