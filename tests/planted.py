"""Synthetic leagues with a learnable signal, combined with dirty rows from `messy_tables`.

Each team has fixed attack and defence parameters across three seasons. Goals are sampled from
Poisson distributions based on those parameters.
"""

from itertools import count, permutations, product

import numpy as np

from tests.building import at, make_fixture
from tests.messy import messy_tables

_LEAGUES, _TEAMS = 8, 12
_HOME_GOALS, _AWAY_GOALS = 1.4, 1.1


def make_synthetic_tables() -> dict[str, list[dict]]:
    """Return rows for `silver_fixtures` and `fixture_updates`, keyed by table name."""
    rng = np.random.default_rng(11)
    attack, defence = rng.lognormal(0, 0.3, (2, _LEAGUES, _TEAMS))
    ids, fixtures, updates = count(10**6), [], []
    schedule = product(
        range(_LEAGUES), (2021, 2022, 2023), permutations(range(_TEAMS), 2)
    )
    for league, season, (home, away) in schedule:
        rates = attack[league, [home, away]] * defence[league, [away, home]]
        goals = rng.poisson(rates * [_HOME_GOALS, _AWAY_GOALS]).tolist()
        day = 365 * (season - 2023) + int(rng.integers(300))
        teams = (100 * (league + 1) + team for team in (home, away))
        row = make_fixture(day, *teams, goals, league=league, season=season) | {
            "fixture_id": next(ids)
        }
        if day > 250:
            fixtures.append(
                row | {"status_short": "NS", "goals_home": None, "goals_away": None}
            )
            continue
        fixtures.append(row)
        for status, minute in (("2H", int(rng.integers(46, 90))), ("FT", 90)):
            score = dict(
                zip(("goals_home", "goals_away"), rng.binomial(goals, minute / 90))
            )
            timestamps = dict.fromkeys(
                ("fetched_at", "received_at"), at(day, minutes=minute)
            )
            state = {
                "update_id": next(ids),
                "status_short": status,
                "status_elapsed": minute,
            }
            updates.append(row | score | timestamps | state)

    dirty_tables = messy_tables()
    return {
        "silver_fixtures": fixtures + dirty_tables["silver_fixtures"],
        "fixture_updates": updates + dirty_tables["fixture_updates"],
    }
