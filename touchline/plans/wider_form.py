"""Extended form features: cross-competition, head-to-head, opponent strength and decayed averages."""

import math

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, count, expr, lag, lead

from touchline.functions.instants import MICROS_PER_DAY, MICROS_PER_HOUR
from touchline.functions.outcomes import points
from touchline.operators.sequences import Sequences, latest, total
from touchline.operators.sides import explode_appearances
from touchline.operators.sizing import reorder_sort_keys
from touchline.plans.form import (
    FORM_LENGTH,
    build_team_histories,
    with_lag_columns,
    with_recent_form,
)
from touchline.schemas import APPEARANCE_KEYS, FIXTURE_KEYS, TEAM_KEYS
from touchline.workspace import materialize

MATCH_LOAD_WINDOW = 14 * MICROS_PER_DAY
DECAY = 0.8

# Orders of magnitude: the weight growth allowed within a block, and where a double underflows to zero.
_BLOCK_DIGITS = 110
_UNDERFLOW_DIGITS = 324


def compute_cross_competition_form(matches: DataFrame) -> DataFrame:
    """Compute last-five form, rest hours and 14-day match count across all competitions.

    The match count is a running sum of events: +1 just after each kick-off and -1 after 14 days.
    Unlike a sliding range window, its cost per row does not depend on match density.
    """
    appearances = explode_appearances(
        matches, [*FIXTURE_KEYS, "unix_micros(fixture_ts_utc) AS kick_off"]
    )
    history = Sequences.of(appearances, ["team_id"], ["kick_off", *FIXTURE_KEYS])
    history = with_lag_columns(with_recent_form(history), ["kick_off"])

    form_cols = ["played", "points_avg", "gf_avg", "ga_avg"]
    rest_hours_expr = f"(kick_off - prev_kick_off) / {MICROS_PER_HOUR} AS rest_hours"
    events_expr = f"""inline(array(
        struct(kick_off AS moment, false AS counts, 0 AS change),
        struct(kick_off AS moment, true AS counts, 1 AS change),
        struct(kick_off + {MATCH_LOAD_WINDOW} AS moment, true AS counts, -1 AS change)))"""
    return (
        history.apply(
            lambda df: df.selectExpr(
                *APPEARANCE_KEYS, *form_cols, rest_hours_expr, events_expr
            )
        )
        .reorder(["moment", "counts", *FIXTURE_KEYS])
        .running(matches_14d=total("change"))
        .rows()
        .where("NOT counts")
        .select(*APPEARANCE_KEYS, *form_cols, "rest_hours", "matches_14d")
    )


def compute_head_to_head(matches: DataFrame) -> DataFrame:
    """Summarise the teams' last five meetings before each match, from the home team's perspective."""
    lower_id_appearances = explode_appearances(
        matches, [*FIXTURE_KEYS, "fixture_ts_utc"]
    ).where("team_id < opp_id")
    meetings = Sequences.of(
        lower_id_appearances, ["team_id", "opp_id"], ["fixture_ts_utc", *FIXTURE_KEYS]
    )
    meetings = with_lag_columns(with_recent_form(meetings), ["fixture_ts_utc"])
    # Meetings with the same timestamp must not count each other, so forward-fill the first one's record.
    record_expr = """IF(fixture_ts_utc = prev_fixture_ts_utc, NULL,
                   struct(played, wins, draws, losses, gf_sum, ga_sum))"""
    forward_filled = meetings.running(record=latest(record_expr)).rows()
    return forward_filled.select(*FIXTURE_KEYS, "is_home", "record.*").selectExpr(
        *FIXTURE_KEYS,
        "played AS meetings",
        "IF(is_home, wins, losses) AS wins",
        "draws",
        "IF(is_home, losses, wins) AS losses",
        "CASE WHEN played = 0 THEN 0 WHEN is_home THEN gf_sum ELSE ga_sum END AS gf_sum",
        "CASE WHEN played = 0 THEN 0 WHEN is_home THEN ga_sum ELSE gf_sum END AS ga_sum",
    )


def compute_opponent_strength(matches: DataFrame) -> DataFrame:
    """Compute both teams' form at each match and the mean pre-match form of recent opponents."""

    def aggregate_opponent_form(window: WindowSpec) -> dict[str, Column]:
        frame = window.rowsBetween(-FORM_LENGTH, -1)
        return {
            "faced_form": avg("opponent_form").over(frame),
            "faced_count": count("opponent_form").over(frame),
        }

    team_form = with_recent_form(build_team_histories(matches)).rows()
    fixture_window = Window.partitionBy(reorder_sort_keys(FIXTURE_KEYS)).orderBy(
        "is_home"
    )
    opponent_form = coalesce(
        lag("own_form").over(fixture_window), lead("own_form").over(fixture_window)
    )
    paired = team_form.selectExpr(
        *APPEARANCE_KEYS, "position AS match_number", "points_avg AS own_form"
    ).withColumn("opponent_form", opponent_form)
    df = (
        Sequences.of(materialize(paired).rows, TEAM_KEYS, ["match_number"])
        .recent(FORM_LENGTH, aggregate_opponent_form)
        .rows()
    )
    return df.select(
        *APPEARANCE_KEYS, "own_form", "opponent_form", "faced_form", "faced_count"
    )


def compute_decayed_averages(matches: DataFrame, decay: float = DECAY) -> DataFrame:
    """Compute season-to-date averages, weighting the k-th most recent match by `decay^(k-1)`.

    Dividing each value by `decay^position` turns the weighted sum into a running sum. Those
    factors would overflow in a long history, so positions restart in each block, and each full
    block's decayed total is carried over to later blocks until its weight underflows to zero.
    """
    if not 0 < decay < 1:
        raise ValueError("The decay must lie strictly between 0 and 1.")
    block_size = math.ceil(_BLOCK_DIGITS / -math.log10(decay))
    max_carry_blocks = math.ceil(_UNDERFLOW_DIGITS / _BLOCK_DIGITS)
    measures = ["points", "gf", "ga"]
    block_keys = [*TEAM_KEYS, "block"]
    decay_sql = f"{decay}D"

    df = build_team_histories(matches).rows().withColumn("points", points())
    df = df.selectExpr(
        *APPEARANCE_KEYS,
        "position - 1 AS played",
        f"played div {block_size} AS block",
        f"played % {block_size} AS step",
        *(f"{name} / pow({decay_sql}, step + 1) AS scaled_{name}" for name in measures),
    )
    carryover = (
        df.groupBy(block_keys)
        .agg(
            count("*").alias("filled"),
            *(F.sum(f"scaled_{m}").alias(m) for m in measures),
        )
        .where(f"filled = {block_size}")
        .withColumn("ahead", expr(f"explode(sequence(1, {max_carry_blocks}))"))
        .groupBy(*TEAM_KEYS, expr("block + ahead AS block"))
        .agg(
            *(
                expr(
                    f"sum({m} * pow({decay_sql}, {block_size}) * pow({decay_sql}, {block_size} * (ahead - 1))) AS {m}"
                )
                for m in measures
            )
        )
    )
    prior_rows_window = (
        Window.partitionBy(block_keys)
        .orderBy("step")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    df = df.withColumns(
        {f"sum_{m}": F.sum(f"scaled_{m}").over(prior_rows_window) for m in measures}
    )
    norm_factor_expr = f"try_divide(pow({decay_sql}, step) * (1 - {decay_sql}), 1 - pow({decay_sql}, played))"
    return df.join(carryover, block_keys, "left").selectExpr(
        *APPEARANCE_KEYS,
        "played",
        *(
            f"(zeroifnull(sum_{m}) + zeroifnull({m})) * {norm_factor_expr} AS {m}_avg"
            for m in measures
        ),
    )
