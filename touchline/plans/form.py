"""Team form features within a season: lagged results, rolling totals and streaks.

Pre-match form excludes the current match, so it can be used for training without target leakage.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    col,
    desc,
    expr,
    lag,
    lit,
    struct,
)

from touchline.functions.outcomes import DRAW_POINTS, WIN_POINTS
from touchline.operators.sequences import Sequences, latest
from touchline.operators.sides import explode_appearances
from touchline.schemas import APPEARANCE_KEYS, FIXTURE_KEYS, FORM_COLUMNS, SEASON_KEYS

# Rolling window size, in matches, for the feature table's `l5_` columns.
FORM_LENGTH = 5

# Streak types and the condition on the result (1 win, 0 draw, -1 loss) that extends each one.
STREAK_CONDITIONS = {
    "win": "= 1",
    "unbeaten": ">= 0",
    "loss": "= -1",
    "winless": "<= 0",
}

_POINTS_EXPR = f"({WIN_POINTS} * wins + {DRAW_POINTS} * draws)"

# Measures derived from `build_window_totals`. Sums and ratios are null before a team's first match.
DERIVED_MEASURES = {
    "losses": "played - wins - draws",
    "points": _POINTS_EXPR,
    "gf_avg": "try_divide(gf_sum, played)",
    "ga_avg": "try_divide(ga_sum, played)",
    "points_avg": f"try_divide({_POINTS_EXPR}, played)",
    "win_rate": "try_divide(wins, played)",
}
FORM_MEASURES = [
    name.removeprefix("l5_") for name in FORM_COLUMNS if name.startswith("l5_")
]


def match_order() -> list[Column]:
    """Return the sort order for appearances: kick-off, home first, then fixture id, nulls last."""
    return [
        asc_nulls_last("fixture_ts_utc"),
        desc("is_home"),
        asc_nulls_last("fixture_id"),
    ]


def build_team_histories(
    fixtures: DataFrame,
    scope: Sequence[str] = tuple(SEASON_KEYS),
    max_rows: int | None = None,
) -> Sequences:
    """Build each team's ordered sequence of appearances, partitioned by `scope`."""
    appearances = explode_appearances(
        fixtures, [*scope, "fixture_id", "fixture_ts_utc"]
    )
    return Sequences.of(appearances, [*scope, "team_id"], match_order(), max_rows)


def build_window_totals(frame: WindowSpec) -> dict[str, Column]:
    """Build aggregates for matches played, wins, draws and goals over a window frame."""
    aggregates = {
        "played": "count(win_int)",
        "wins": "count_if(win_int = 1)",
        "draws": "count_if(win_int = 0)",
        "gf_sum": "try_sum(gf)",
        "ga_sum": "try_sum(ga)",
    }
    return {name: expr(aggregate).over(frame) for name, aggregate in aggregates.items()}


def with_derived(rows: DataFrame) -> DataFrame:
    """Add losses, points and averages to rows that have the `build_window_totals` columns."""
    return rows.withColumns(
        {name: expr(formula) for name, formula in DERIVED_MEASURES.items()}
    )


def with_recent_form(
    history: Sequences, window_size: int = FORM_LENGTH, after_match: bool = False
) -> Sequences:
    """Add rolling totals and `DERIVED_MEASURES` over the previous `window_size` appearances.

    With `after_match`, the window ends at the current appearance instead. `last_result` is the
    result of the last appearance in the window, or null if the window is empty.
    """
    start, end = (1 - window_size, 0) if after_match else (-window_size, -1)

    def build_columns(window: WindowSpec) -> dict[str, Column]:
        last_result = col("win_int") if after_match else lag("win_int").over(window)
        return {
            **build_window_totals(window.rowsBetween(start, end)),
            "last_result": last_result,
        }

    return history.recent(window_size, build_columns).apply(with_derived)


def with_lag_columns(history: Sequences, columns: Sequence[str]) -> Sequences:
    """Add `prev_<column>` with the previous appearance's value, or null for the first one."""
    return history.recent(
        1, lambda window: {f"prev_{c}": lag(c).over(window) for c in columns}
    )


def with_streaks(
    history: Sequences, streak_types: Sequence[str], result_col: str
) -> Sequences:
    """Add `<streak_type>_run`: the actual length of the `result_col` streak ending at each row."""
    last_breaks = {
        f"{k}_run": latest(f"IF({result_col} {STREAK_CONDITIONS[k]}, NULL, position)")
        for k in streak_types
    }
    lengths = {name: expr(f"position - coalesce({name}, 0)") for name in last_breaks}
    return history.running(**last_breaks).with_columns(lengths)


def window_columns(window_size: int) -> Mapping[str, Column]:
    """Return the `with_recent_form` measures keyed by feature name, such as `l5_gf_avg`."""
    return {f"l{window_size}_{name}": expr(f"double({name})") for name in FORM_MEASURES}


def with_form_columns(history: Sequences, after_match: bool = False) -> Sequences:
    """Add the feature table's eleven form columns.

    Streaks use an established encoding that stored models depend on: 0 for no streak, otherwise
    the streak length plus one. Use `compute_prematch_streaks` for the actual lengths.
    """
    columns = {
        **window_columns(FORM_LENGTH),
        "streak_wins": expr("IF(win_run = 0, 0, win_run + 1)"),
        "streak_unbeaten": expr("IF(unbeaten_run = 0, 0, unbeaten_run + 1)"),
    }
    history = with_recent_form(history, FORM_LENGTH, after_match)
    history = with_streaks(history, ["win", "unbeaten"], "last_result")
    return history.with_columns(columns)


def build_team_rows(fixtures: DataFrame) -> DataFrame:
    """Build one row per team and finished fixture, with its current and previous result."""
    result_cols = ["gf", "ga", "win_int"]
    return (
        with_lag_columns(build_team_histories(fixtures), result_cols)
        .rows()
        .selectExpr(
            *APPEARANCE_KEYS,
            "opp_id",
            "fixture_ts_utc",
            *result_cols,
            "position AS match_number",
            *(f"prev_{name}" for name in result_cols),
        )
    )


def compute_form_windows(
    fixtures: DataFrame, window_sizes: Sequence[int] = (3, 5, 10)
) -> DataFrame:
    """Compute pre-match form per appearance and window size, using a single sort."""

    def build_window_structs(window: WindowSpec) -> dict[str, Column]:
        structs = [
            struct(
                lit(size).alias("window_size"),
                *(
                    v.alias(name)
                    for name, v in build_window_totals(
                        window.rowsBetween(-size, -1)
                    ).items()
                ),
            )
            for size in window_sizes
        ]
        return {"windows": array(*structs)}

    form_df = (
        build_team_histories(fixtures)
        .recent(max(window_sizes), build_window_structs)
        .rows()
    )
    return with_derived(form_df.selectExpr(*APPEARANCE_KEYS, "inline(windows)")).select(
        *APPEARANCE_KEYS,
        *(
            "window_size",
            "played",
            "wins",
            "draws",
            "losses",
            "points",
            "gf_sum",
            "ga_sum",
        ),
        *("gf_avg", "ga_avg", "points_avg", "win_rate"),
    )


def compute_prematch_streaks(fixtures: DataFrame) -> DataFrame:
    """Compute a team's winning, unbeaten, losing and winless streaks before each appearance."""
    history = with_lag_columns(build_team_histories(fixtures), ["win_int"])
    streaks = with_streaks(history, list(STREAK_CONDITIONS), "prev_win_int").rows()
    return streaks.select(
        *APPEARANCE_KEYS, *(f"{streak_type}_run" for streak_type in STREAK_CONDITIONS)
    )


def compute_home_away_form(matches: DataFrame) -> DataFrame:
    """Compute form from recent home matches for the home team, away matches for the away team."""
    appearances = explode_appearances(matches, [*FIXTURE_KEYS, "fixture_ts_utc"])
    history = Sequences.of(
        appearances, [*SEASON_KEYS, "is_home", "team_id"], match_order()
    )
    form_df = with_recent_form(history).rows()
    return form_df.select(*APPEARANCE_KEYS, "played", "points_avg", "gf_avg", "ga_avg")
