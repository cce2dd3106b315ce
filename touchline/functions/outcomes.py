"""Column expressions for match results, league points and training labels."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import expr, try_subtract, when

# League points for a win and a draw.
WIN_POINTS = 3
DRAW_POINTS = 1

# Bucket edges for the goal difference (home minus away), and the 1X2 label for each bucket.
MARGIN_EDGES = (-100, -0.5, 0.5, 100)
MARGIN_LABELS = ("2", "X", "1")
# The over/under label is 1 when total goals exceed this threshold.
GOAL_LINE = 2.5


def bucketize(
    value: Column, edges: Sequence[float], labels: Sequence[object]
) -> Column:
    """Map `value` to the label of its bucket `(edges[i], edges[i + 1]]`; null if out of range."""
    if len(edges) != len(labels) + 1:
        raise ValueError("There must be one more edge than there are labels.")
    bucket = when(value <= edges[0], None)
    for upper, label in zip(edges[1:], labels):
        bucket = bucket.when(value <= upper, label)
    return bucket


def result_sign(scored: str, conceded: str) -> Column:
    """Return 1 for a win, 0 for a draw, -1 for a loss and null if a score is missing."""
    return expr(f"int({scored} > {conceded}) - int({scored} < {conceded})")


def points(result: str = "win_int") -> Column:
    """Convert a `result_sign` value to league points."""
    return expr(
        f"CASE {result} WHEN 1 THEN {WIN_POINTS} WHEN 0 THEN {DRAW_POINTS} WHEN -1 THEN 0 END"
    )


def label_1x2() -> Column:
    """Return '1' (home win), 'X' (draw) or '2' (away win); null if the margin is out of range."""
    return bucketize(
        try_subtract("goals_home", "goals_away"), MARGIN_EDGES, MARGIN_LABELS
    )


def over_line(
    home: str = "goals_home", away: str = "goals_away", line: float = GOAL_LINE
) -> Column:
    """Return 1 if total goals exceed `line`, 0 if not, and null if a score is missing."""
    return expr(f"bigint(CAST({home} AS decimal(20,0)) + {away} > {line})")


def labels() -> dict[str, Column]:
    """Return both training label expressions, keyed by column name."""
    return {"label_1x2": label_1x2(), "label_ou25": over_line()}
