"""Projections for unfinished seasons, based on the teams' attack and defence ratings.

Expected points are computed analytically from the Poisson model. The probabilities of finishing
first and last depend on all results jointly, so they are estimated by Monte Carlo simulation of the
remaining fixtures. Each result is sampled from a hash of its fixture and simulation id, so both
teams get the same result without a join and reruns are deterministic. Samples are generated and
aggregated within tasks, and never shuffled.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    ceil,
    count,
    exp,
    expr,
    greatest,
    lit,
    sequence,
    struct,
    xxhash64,
)

from touchline.functions.outcomes import DRAW_POINTS, WIN_POINTS, points
from touchline.operators.sides import explode_appearances
from touchline.operators.sizing import broadcast_if_small
from touchline.plans import silver
from touchline.ratings.strengths import fit_attack_and_defence, compute_goal_baselines
from touchline.schemas import FIXTURE_KEYS, SEASON_KEYS, SIDES, TEAM_KEYS
from touchline.session import get_parallelism
from touchline.workspace import materialize

# With this many simulations, an estimated probability has a standard error of 0.009 at most.
NUM_SIMULATIONS = 3000

_REMAINING_FILTER = f"status_short IN ('NS', 'PST') AND fixture_id IS NOT NULL AND {silver.DISTINCT_TEAMS_FILTER}"
_DRAWS_PER_TASK = 20_000_000
_SAMPLES_PER_BATCH = 200_000
_XXH64_PRIMES = np.array(
    [
        0x9E3779B185EBCA87,
        0xC2B2AE3D27D4EB4F,
        0x165667B19E3779F9,
        0x27D4EB2F165667C5,
    ],
    np.uint64,
)


def project_seasons(
    fixtures: DataFrame, num_simulations: int = NUM_SIMULATIONS
) -> DataFrame:
    """Return each team's `points`, `remaining` fixture count, `expected_points`, `p_first` and
    `p_last` for seasons with both results and remaining fixtures. Tied teams share a position.
    """
    played = silver.filter_plausible_scores(silver.filter_valid_matches(fixtures))
    remaining = fixtures.where(_REMAINING_FILTER)
    played = materialize(
        played.join(
            broadcast_if_small(remaining.select(SEASON_KEYS).distinct()),
            SEASON_KEYS,
            "semi",
        )
    ).rows
    appearances = materialize(_build_remaining_appearances(remaining, played))

    results = explode_appearances(played, SEASON_KEYS).select(
        *TEAM_KEYS, points().alias("points")
    )
    standings = materialize(
        results.unionByName(appearances.rows, allowMissingColumns=True)
        .groupBy(TEAM_KEYS)
        .agg(
            expr("zeroifnull(sum(points)) AS points"),
            count("win").alias("remaining"),
            expr(
                f"zeroifnull(sum({WIN_POINTS} * win + {DRAW_POINTS} * draw)) AS to_come"
            ),
        )
    )
    finish_counts = _places(
        materialize(_select_contenders(standings.rows)).rows,
        appearances.rows,
        num_simulations,
    )
    return standings.rows.join(finish_counts, TEAM_KEYS, "left").selectExpr(
        *TEAM_KEYS,
        *("points", "remaining", "points + to_come AS expected_points"),
        *(
            f"round(zeroifnull({position}s) / {num_simulations}, 12) AS p_{position}"
            for position in ("first", "last")
        ),
    )


def _build_remaining_appearances(remaining: DataFrame, played: DataFrame) -> DataFrame:
    """Return one row per team and remaining fixture, with its `win` and `draw` probabilities."""
    ratings = broadcast_if_small(fit_attack_and_defence(played))
    fixtures = remaining.join(
        broadcast_if_small(compute_goal_baselines(played)), SEASON_KEYS
    )
    for side in SIDES:
        side_ratings = ratings.select(*TEAM_KEYS, "attack", "defence")
        side_ratings = side_ratings.toDF(
            *SEASON_KEYS,
            *(f"{side}_{name}" for name in ("team_id", "attack", "defence")),
        )
        fixtures = fixtures.join(
            side_ratings, [*SEASON_KEYS, f"{side}_team_id"], "left"
        )
    home_mean, away_mean = (
        expr(
            f"{team_side}_base * coalesce({team_side}_attack, 1) * coalesce({opp_side}_defence, 1)"
        )
        for team_side, opp_side in (SIDES, reversed(SIDES))
    )
    return fixtures.withColumn(
        "odds", _outcome_probabilities(home_mean, away_mean)
    ).selectExpr(
        *FIXTURE_KEYS,
        "odds.draw",
        """stack(2, true, home_team_id, odds.home, false, away_team_id, odds.away)
           AS (is_home, team_id, win)""",
    )


def _outcome_probabilities(home_mean: Column, away_mean: Column) -> Column:
    """Compute `home` win, `draw` and `away` win probabilities by summing over the higher score."""
    fields = (
        "home_now",
        "away_now",
        "home_fewer",
        "away_fewer",
        "home",
        "draw",
        "away",
    )

    def build_state(*values: Column) -> Column:
        return struct(*(value.alias(name) for name, value in zip(fields, values)))

    def accumulate_score(acc: Column, goals: Column) -> Column:
        home_pmf, away_pmf, home_cdf, away_cdf, p_home, p_draw, p_away = (
            acc[name] for name in fields
        )
        return build_state(
            home_pmf * home_mean / (goals + 1),
            away_pmf * away_mean / (goals + 1),
            home_cdf + home_pmf,
            away_cdf + away_pmf,
            p_home + home_pmf * away_cdf,
            p_draw + home_pmf * away_pmf,
            p_away + away_pmf * home_cdf,
        )

    # Truncate the distribution at a score where the tail probability is below 1e-9.
    scores = sequence(lit(0), ceil(2 * greatest(home_mean, away_mean)).cast("int") + 20)
    initial_state = build_state(exp(-home_mean), exp(-away_mean), *[lit(0.0)] * 5)
    return aggregate(scores, initial_state, accumulate_score)


def _select_contenders(standings: DataFrame) -> DataFrame:
    """Select the teams that can still finish first or last; the rest affect neither position.

    Each team gets its own `entrant` key, except that teams that have finished on equal points
    share one.
    """
    max_points = f"points + {WIN_POINTS} * remaining"
    bounds = standings.groupBy(SEASON_KEYS).agg(
        expr("max(points) AS top"), expr(f"min({max_points}) AS foot")
    )
    entrant_expr = (
        "IF(remaining = 0, concat('points ', points), concat('team ', team_id))"
    )
    return (
        standings.join(broadcast_if_small(bounds), SEASON_KEYS)
        .where(f"{max_points} >= top OR points <= foot")
        .selectExpr(*TEAM_KEYS, "points", f"{entrant_expr} AS entrant")
    )


def _places(
    contenders: DataFrame, appearances: DataFrame, num_simulations: int
) -> DataFrame:
    """Count each contender's `firsts` and `lasts` over all simulations, splitting ties evenly.

    The simulations of a season with many fixtures are split into blocks that run in parallel.
    """
    entrant_keys = [*SEASON_KEYS, "entrant"]
    entrants = contenders.groupBy(*entrant_keys, "points").agg(
        F.min("team_id").alias("team_id"), count("*").alias("teams")
    )
    # The left join gives an entrant with no remaining fixtures one row that earns no points.
    schedule = materialize(
        entrants.join(appearances, TEAM_KEYS, "left").select(
            *entrant_keys,
            *("points", "teams", "win", "draw"),
            xxhash64(*FIXTURE_KEYS).alias("seed"),
            expr("IF(is_home, 1D, -1D) AS sign"),
        )
    )
    num_blocks = expr(
        f"least(count(*) * {num_simulations} div {_DRAWS_PER_TASK} + 1, {num_simulations}) AS blocks"
    )
    num_partitions = max(
        get_parallelism(appearances.sparkSession),
        schedule.count * num_simulations // _DRAWS_PER_TASK,
    )
    finish_counts = (
        schedule.rows.join(
            broadcast_if_small(schedule.rows.groupBy(SEASON_KEYS).agg(num_blocks)),
            SEASON_KEYS,
        )
        .withColumn("block", expr("explode(sequence(1, blocks))"))
        .repartition(num_partitions, *SEASON_KEYS, "block")
        .groupBy(*SEASON_KEYS, "block")
        .applyInArrow(
            lambda group: _simulate_block(group, num_simulations),
            "league bigint, season bigint, entrant string, firsts double, lasts double",
        )
        .groupBy(entrant_keys)
        .agg(F.sum("firsts").alias("firsts"), F.sum("lasts").alias("lasts"))
    )
    return contenders.join(finish_counts, entrant_keys).select(
        *TEAM_KEYS, "firsts", "lasts"
    )


def _simulate_block(schedule: pa.Table, num_simulations: int) -> pa.Table:
    """Run one block of a season's simulations and count each entrant's `firsts` and `lasts`."""
    schedule = schedule.sort_by("entrant")
    entrant_ids = schedule["entrant"].to_numpy()
    offsets = np.flatnonzero(np.append(True, entrant_ids[1:] != entrant_ids[:-1]))
    entrants = schedule.take(offsets)
    current_points, team_counts = (
        entrants[name].to_numpy()[:, None] for name in ("points", "teams")
    )
    seed, sign, p_win, p_draw = (
        schedule[name].to_numpy()[:, None] for name in ("seed", "sign", "win", "draw")
    )
    simulation_ids = np.arange(
        schedule["block"][0].as_py(), num_simulations + 1, schedule["blocks"][0].as_py()
    )

    first_counts, last_counts = np.zeros((2, len(offsets)))
    batch_size = max(1, _SAMPLES_PER_BATCH // schedule.num_rows)
    for start in range(0, len(simulation_ids), batch_size):
        samples = 0.5 + sign / 2.0**64 * _xxhash64(
            seed, simulation_ids[start : start + batch_size]
        )
        match_points = np.where(
            samples < p_win, WIN_POINTS, DRAW_POINTS * (samples < p_win + p_draw)
        )
        final_points = current_points + np.add.reduceat(match_points, offsets)
        for counts, position_points in (
            (first_counts, final_points.max(axis=0)),
            (last_counts, final_points.min(axis=0)),
        ):
            position_mask = final_points == position_points
            counts += (position_mask / (position_mask * team_counts).sum(axis=0)).sum(
                axis=1
            )
    season_columns = {name: entrants[name].cast(pa.int64()) for name in SEASON_KEYS}
    return pa.table(
        {
            **season_columns,
            "entrant": entrants["entrant"],
            "firsts": first_counts,
            "lasts": last_counts,
        }
    )


def _xxhash64(seeds: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Compute the signed XXH64 of each 32-bit value for each seed in the column vector `seeds`."""
    prime1, prime2, prime3, prime5 = _XXH64_PRIMES
    state = (seeds.view(np.uint64) + prime5 + np.uint64(4)) ^ (
        values.astype(np.uint64) * prime1
    )
    state = (state << 23 | state >> 41) * prime2 + prime3
    state = (state ^ state >> 33) * prime2
    state = (state ^ state >> 29) * prime3
    return (state ^ state >> 32).view(np.int64)
