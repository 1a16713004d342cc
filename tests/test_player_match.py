"""Players of published tables found again in the rosters. All names are made up for the tests."""

from __future__ import annotations

import itertools

from rinkflow.operators.player_match import match_players, season_players
from rinkflow.plans.games import GamePlan
from tests.games import AWAY, FrameTables, doc, play

PLAYERS = "season string, player_id string, team string, player string, position string, GP long, G long, A1 long, A2 long"
PUBLISHED = "Season int, Player string, Team string, position string, GP long, G long, A1 long, A2 long, known string"
FIRST = ["Anna", "Bérénice", "Carla", "Dorte", "Ella", "Freya", "Gudrun", "Hedda"]
LAST = ["Ahlström", "Bakker", "O'Dowd", "de la Cruz", "Eriksen", "Fjørtoft", "Grabowska", "Hutchinson"]


def league():
    """64 players of 4 teams; every ninth moved to the next team during the season."""
    for k, (first, last) in enumerate(itertools.product(FIRST, LAST)):
        teams = [f"T{k % 4}", f"T{(k + 1) % 4}"][:2 if k % 9 == 0 else 1]
        for t, team in enumerate(teams):
            yield ("2017", f"p{k}", team, f"{first} {last}", "FDG"[k % 3], 5 + k % 11 + t, k % 7, k % 5, k % 3)


def respelt(name: str, k: int) -> str:
    first, last = name.split(" ", 1)
    return [name, f"{last}, {first}", f"{first[0]}. {last}", name.upper(), f"{first} {last}-Jones",
            f"{first} {last[:-2]}{last[-1]}{last[-2]}", name.translate(str.maketrans("éöø", "eoo"))][k % 7]


def matched(spark, published, players):
    found = match_players(spark.createDataFrame(published, PUBLISHED), spark.createDataFrame(players, PLAYERS))
    return found.collect()


def test_finds_respelt_and_traded_players(spark):
    players = list(league())
    published = [(int(season), respelt(name, k), team, position, *counts, player)
                 for k, (season, player, team, name, position, *counts) in enumerate(players)]
    rows = matched(spark, published, players)
    given = [r for r in rows if r.player_id]
    assert len(rows) == len(players)
    assert all(r.player_id == r.known for r in given)
    assert len(given) >= 0.95 * len(rows)


def test_strangers_and_equal_candidates_stay_unmatched(spark):
    players = list(league())
    twins = [("2017", f"twin{k}", "T1", "Ida Jansson", "F", 9, 1, 1, 1) for k in range(2)]
    published = [(int(season), name, team, position, *counts, player)
                 for season, player, team, name, position, *counts in players]
    odd = [(2017, "Ida Jansson", "T1", "F", 9, 1, 1, 1, "either twin"), (2017, "Wilma Quist", "T1", "F", 30, 9, 9, 9, "unlisted"),
           (2016, "Anna Bakker", "T1", "D", 6, 1, 1, 1, "another season"), (2017, None, "T1", "F", 9, 1, 1, 1, "no name"),
           (None, "Anna Bakker", None, None, None, None, None, None, "no season"), (2017, "", None, None, 1, 1, 1, 1, "empty")]
    found = {r.known: r.player_id for r in matched(spark, published + odd, players + twins)}
    assert all(found[known] is None for *_, known in odd)
    assert sum(found[p[1]] == p[1] for p in players) == len(players)


def test_repeated_rows_match_alike_and_missing_numbers_do_no_harm(spark):
    players = list(league())
    published = [(int(season), name, team, None, None, None, None, None, player)
                 for season, player, team, name, *_ in players] * 2
    rows = matched(spark, published, players)
    assert len(rows) == 2 * len(players) and all(r.player_id == r.known for r in rows)


def test_empty_tables_and_columns_of_the_same_names(spark):
    players = list(league())
    assert matched(spark, [], players) == []
    published = spark.createDataFrame([(2017, "Anna Bakker", "T1", "D", 6, 1, 1, 1, "x")], PUBLISHED)
    clashing = published.selectExpr("*", "known row", "known odds", "known player_id", "known `a.b`")
    found = match_players(clashing, spark.createDataFrame([], PLAYERS)).collect()
    assert [(r.row, r.odds, r["a.b"], r.player_id, r.probability) for r in found] == [("x", "x", "x", None, None)]


def test_season_players_count_games_goals_and_assists(spark):
    games = [doc([play(10, "Faceoff"), play(20, "Goal", player="p1", assist1="g1", assist2="p2"),
                  play(30, "Goal", AWAY, player="p2", assist1=None)], game_id="1"),
             doc([play(5, "Goal", player="p1", assist1="g1")], game_id="2", doc_id=2), doc([], game_id="3", doc_id=3)]
    found = season_players(GamePlan(FrameTables(spark, games))).collect()
    assert {(r.season, r.player_id, r.team, r.player, r.position, r.GP, r.G, r.A1, r.A2) for r in found} == {
        ("2017", "p1", "HOM", "Ann One", "F", 2, 2, 0, 0), ("2017", "p2", "AWY", "Bea Two", "D", 2, 1, 0, 1),
        ("2017", "g1", "HOM", "Cal Keeper", "G", 2, 0, 2, 0), ("2017", "g2", "AWY", "Dee NA", "G", 2, 0, 0, 0)}
