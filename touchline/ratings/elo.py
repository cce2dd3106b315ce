"""Elo ratings, updated sequentially over each league's matches.

A league within the group size limit is replayed in a single task. A larger one is split into
consecutive chunks that are replayed in parallel from estimated opening ratings. Each iteration
corrects the estimates from the preceding chunks' closing ratings and makes at least one more chunk
exact. Because the influence of an opening rating decays, the estimates usually converge in far
fewer iterations than there are chunks.
"""

import math
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from touchline.functions.outcomes import result_sign
from touchline.operators.sequences import number_rows
from touchline.operators.sizing import split_hot
from touchline.schemas import FIXTURE_KEYS
from touchline.session import get_max_group_rows
from touchline.workspace import materialize, pin_pass

INITIAL_RATING = 1500.0
K_FACTOR = 20.0
SCALE = 400.0

_SORT_COLUMNS = ["fixture_ts_utc", "season", "fixture_id"]
# Changes in opening ratings below this threshold between iterations are only rounding error.
_CONVERGENCE_TOLERANCE = 1e-10
# Sensitivity of a team's rating update to its own rating, excluding the result variance factor.
_SELF_CORRECTION = K_FACTOR * math.log(10) / SCALE
_RATINGS_SCHEMA = (
    "league bigint, season bigint, fixture_id bigint,"
    " home_rating double, away_rating double, home_expected double"
)
_CLOSING_RATINGS_SCHEMA = "league bigint, chunk bigint, team_id bigint, opening double, closing double, memory double"


def compute_prematch_ratings(matches: DataFrame) -> DataFrame:
    """Compute both teams' pre-match Elo ratings and the home team's expected result."""
    result = ((result_sign("goals_home", "goals_away") + 1) / 2).alias("result")
    games = matches.select(
        *FIXTURE_KEYS, "fixture_ts_utc", "home_team_id", "away_team_id", result
    )
    small_leagues, large_leagues = split_hot(games, ["league"])
    ratings = small_leagues.groupBy("league").applyInArrow(
        lambda group: _EloReplay(group).rated(), _RATINGS_SCHEMA
    )
    return (
        ratings
        if large_leagues is None
        else ratings.union(_rate_in_chunks(large_leagues))
    )


class _EloReplay:
    """Applies Elo updates to consecutive games of one league, starting from the opening ratings."""

    def __init__(self, games: pa.Table, opening_ratings: pa.Table | None = None):
        self.games = games.sort_by([(name, "ascending") for name in _SORT_COLUMNS])
        self.opening = (
            dict(_rows(opening_ratings, "team_id", "opening"))
            if opening_ratings is not None
            else {}
        )
        self.rating = ratings = defaultdict(lambda: INITIAL_RATING, self.opening)
        self.before = []
        for home, away, result in _rows(
            self.games, "home_team_id", "away_team_id", "result"
        ):
            expected = 1 / (1 + 10 ** ((ratings[away] - ratings[home]) / SCALE))
            self.before.append((ratings[home], ratings[away], expected))
            delta = K_FACTOR * (result - expected)
            ratings[home] += delta
            ratings[away] -= delta

    def rated(self) -> pa.Table:
        """Return each game's pre-match ratings and expected home result."""
        columns = [*FIXTURE_KEYS, "home_rating", "away_rating", "home_expected"]
        return pa.table(
            [*self.games.select(FIXTURE_KEYS).columns, *zip(*self.before)], columns
        )

    def closings(self) -> pa.Table:
        """Return each team's opening and closing rating in this chunk.

        `memory` is the fraction of an opening rating error that propagates to the closing rating.
        """
        sensitivity = defaultdict(lambda: 1.0)
        pairings = _rows(self.games, "home_team_id", "away_team_id")
        for (home, away), (_, _, expected) in zip(pairings, self.before):
            decay_factor = 1 - _SELF_CORRECTION * expected * (1 - expected)
            sensitivity[home] *= decay_factor
            sensitivity[away] *= decay_factor
        teams = list(self.rating)
        return pa.table(
            {
                **{
                    key: pa.repeat(self.games[key][0], len(teams))
                    for key in ("league", "chunk")
                },
                "team_id": teams,
                "opening": [self.opening[team] for team in teams],
                "closing": [self.rating[team] for team in teams],
                "memory": [sensitivity[team] for team in teams],
            }
        )


def _rate_in_chunks(games: DataFrame) -> DataFrame:
    """Rate leagues that are too large for one task. After n iterations, n + 1 chunks are exact.

    Each iteration replays only the chunks in which an opening rating has changed.
    """
    chunk_keys = ["league", "chunk"]
    chunk_size = get_max_group_rows(games.sparkSession)
    numbered = number_rows(games, ["league"], _SORT_COLUMNS)
    chunk_id = expr(f"(position - 1) div {chunk_size}")
    chunks = materialize(numbered.withColumn("chunk", chunk_id), last=F.max("chunk"))
    teams = chunks.rows.selectExpr(
        *chunk_keys, "explode(array(home_team_id, away_team_id)) AS team_id"
    )
    initial_state = {
        "opening": INITIAL_RATING,
        "closing": INITIAL_RATING,
        "memory": 1.0,
        "shift": 1.0,
    }
    opening_ratings = materialize(
        teams.distinct().withColumns({k: lit(v) for k, v in initial_state.items()})
    )

    for _ in range(chunks.metrics["last"]):
        stale_chunks = opening_ratings.no_larger(
            opening_ratings.rows.where("shift <> 0").select(chunk_keys).distinct()
        )
        # Re-alias the columns to avoid ambiguous key references in the cogroup.
        replay_games, replay_ratings = (
            df.join(stale_chunks, chunk_keys, "semi").select(
                [col(name).alias(name) for name in df.columns]
            )
            for df in (chunks.rows, opening_ratings.rows)
        )
        replayed = (
            replay_games.groupBy(chunk_keys)
            .cogroup(replay_ratings.groupBy(chunk_keys))
            .applyInArrow(
                lambda chunk, ratings: _EloReplay(chunk, ratings).closings(),
                _CLOSING_RATINGS_SCHEMA,
            )
        )
        closing_ratings = replayed.union(
            opening_ratings.rows.join(stale_chunks, chunk_keys, "anti").drop("shift")
        )
        by_team = closing_ratings.repartition("league", "team_id")
        by_team = by_team.sortWithinPartitions("league", "team_id", "chunk")
        corrected = by_team.mapInArrow(
            _correct_opening_ratings, f"{_CLOSING_RATINGS_SCHEMA}, shift double"
        )
        opening_ratings = pin_pass(corrected, shift=expr("max(abs(shift))"))
        if opening_ratings.metrics["shift"] <= _CONVERGENCE_TOLERANCE:
            break

    cogrouped = chunks.rows.groupBy(chunk_keys).cogroup(
        opening_ratings.rows.groupBy(chunk_keys)
    )
    return cogrouped.applyInArrow(
        lambda chunk, ratings: _EloReplay(chunk, ratings).rated(), _RATINGS_SCHEMA
    )


def _correct_opening_ratings(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Propagate opening rating corrections through each team's chunks, scaled by `memory`."""
    current_key, rating = None, INITIAL_RATING
    for batch in batches:
        opening_ratings, shifts = [], []
        for *team_key, old_opening, closing, sensitivity in _rows(
            batch, "league", "team_id", "opening", "closing", "memory"
        ):
            if team_key != current_key:
                current_key, rating = team_key, INITIAL_RATING
            opening_ratings.append(rating)
            shifts.append(rating - old_opening)
            rating = closing + sensitivity * (rating - old_opening)
        opening_index = batch.schema.get_field_index("opening")
        corrected = batch.set_column(
            opening_index, "opening", pa.array(opening_ratings, pa.float64())
        )
        yield corrected.append_column("shift", pa.array(shifts, pa.float64()))


def _rows(table: pa.Table | pa.RecordBatch, *columns: str) -> Iterator[tuple]:
    return zip(*(table[name].to_numpy().tolist() for name in columns))
