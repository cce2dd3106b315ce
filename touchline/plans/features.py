"""Build the feature table: one row per match with its labels and both teams' pre-match form."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    expr,
    lit,
    struct,
    try_add,
    try_subtract,
    when,
)

from touchline.functions.outcomes import labels
from touchline.operators.changes import change_kind, differs, pair_versions
from touchline.operators.sequences import Sequences, latest
from touchline.operators.sides import (
    explode_appearances,
    appearances_to_fixtures,
    with_both_sides,
)
from touchline.operators.sizing import broadcast_if_small
from touchline.plans import silver
from touchline.plans.form import (
    match_order,
    build_team_histories,
    with_form_columns,
    with_lag_columns,
)
from touchline.schemas import (
    FEATURE_COLUMNS,
    FIXTURE_KEYS,
    FOLDER_KEYS,
    FORM_COLUMNS,
    FORM_FEATURES,
    LABEL_COLUMNS,
    SEASON_KEYS,
    SIDES,
    TEAM_KEYS,
)

KICK_OFF_COLUMNS = ["fixture_ts_utc", "home_team_id", "away_team_id"]

# Checks document settings: the null label placeholder and the maximum columns listed per side.
NULL_LABEL = "null"
MAX_LISTED_COLUMNS = 8


def build_feature_table(fixtures: DataFrame, at_most: int | None = None) -> DataFrame:
    """Build the 47 feature columns for the finished fixtures in each partition.

    Partitions are processed independently, so each reflects only the data available on its date.
    Windows run on narrow team rows; the wide silver row is joined once at the end. All columns of
    a side without a team id are null. `at_most` is a known upper bound on appearances per team.
    """
    finished = silver.filter_finished(fixtures)
    form = with_form_columns(
        build_team_histories(finished, FOLDER_KEYS, at_most)
    ).rows()
    side_columns = {}
    for side in SIDES:
        team_id = col(f"{side}_team_id")
        side_columns[f"{side}_fixture_ts_utc"] = when(
            team_id.isNotNull(), col("fixture_ts_utc")
        )
        side_columns[f"{side}_{side}_team_id"] = team_id
    features = with_both_sides(finished, form, FOLDER_KEYS, FORM_COLUMNS).withColumns(
        {**labels(), **side_columns}
    )
    available_columns = set(features.columns)
    return features.selectExpr(
        *FOLDER_KEYS, *(name for name in FEATURE_COLUMNS if name in available_columns)
    )


def label_fixtures(fixtures: DataFrame) -> DataFrame:
    """Compute goal difference, total goals and both labels for full-time fixtures.

    Values are null where a score is missing.
    """
    return silver.filter_full_time(fixtures).select(
        *FIXTURE_KEYS,
        try_subtract("goals_home", "goals_away").alias("goal_diff"),
        try_add("goals_home", "goals_away").alias("total_goals"),
        *(label.alias(name) for name, label in labels().items()),
    )


def with_form_as_of_kick_off(
    targets: DataFrame,
    results: DataFrame,
    team_keys: Sequence[str],
    compute_form: Callable[[Sequences], Sequences],
    columns: Sequence[str],
) -> DataFrame:
    """As-of join both teams' form `columns` to each target, using results strictly before kick-off.

    `compute_form` adds the post-match values of those columns to `results`, grouped by
    `team_keys`. Targets sort after all results during that step so they do not affect rolling
    windows or streaks. Rows are then re-sorted by kick-off and the values are forward-filled onto
    the targets; both steps share a shuffle. Columns are null for a team with no earlier results.
    """
    keep_columns = [*FIXTURE_KEYS, "fixture_ts_utc"]
    target_appearances = explode_appearances(
        targets, [*keep_columns, "false AS is_result"]
    )
    result_appearances = explode_appearances(
        results.where("fixture_ts_utc IS NOT NULL"),
        [*keep_columns, "true AS is_result"],
    )
    order = _result_order(team_keys)
    history = compute_form(
        Sequences.of(
            result_appearances.unionByName(target_appearances),
            team_keys,
            [desc("is_result"), *order],
        )
    )
    latest_form = latest(f"IF(is_result, struct({', '.join(columns)}), NULL)")
    forward_filled = history.reorder(
        ["fixture_ts_utc", "is_result", *order[1:]]
    ).running(form=latest_form)
    form = (
        forward_filled.rows()
        .where("NOT is_result")
        .select(*FIXTURE_KEYS, "is_home", "form.*")
    )
    return with_both_sides(targets, form, SEASON_KEYS, columns)


def with_prematch_form(
    results: DataFrame,
    team_keys: Sequence[str],
    compute_form: Callable[[Sequences], Sequences],
    columns: Sequence[str],
    at_most: int | None = None,
) -> DataFrame:
    """Compute both teams' pre-match form for `results` with known kick-off times.

    Equivalent to `with_form_as_of_kick_off` with `results` as the targets, at half the cost. Each
    match uses the post-match values of the previous one. Matches with the same kick-off time do
    not affect each other, so they all share the pre-match values of the first. Results must have
    team ids; the only other input columns retained are the fixture key, kick-off and goals.
    """
    keep_columns = [*FIXTURE_KEYS, "fixture_ts_utc"]
    history = compute_form(
        Sequences.of(
            explode_appearances(results, keep_columns),
            team_keys,
            _result_order(team_keys),
            at_most,
        )
    )
    history = history.with_columns({"form": struct(*columns)})
    prematch_form = latest(
        "IF(fixture_ts_utc = prev_fixture_ts_utc, NULL, struct(prev_form))"
    )
    forward_filled = with_lag_columns(history, ["fixture_ts_utc", "form"]).running(
        before=prematch_form
    )
    appearance_columns = ["is_home", "team_id", "opp_id", "gf", "ga"]
    return appearances_to_fixtures(
        forward_filled.rows().select(
            *keep_columns, *appearance_columns, "before.prev_form.*"
        ),
        keep_columns,
        columns,
    )


def _result_order(team_keys: Sequence[str]) -> list[Column | str]:
    """Return the match order with tie-breakers for teams tracked across leagues or seasons."""
    return [*match_order(), *(name for name in SEASON_KEYS if name not in team_keys)]


def build_upcoming_features(fixtures: DataFrame) -> DataFrame:
    """Build the training table's form columns for upcoming fixtures.

    Completed seasons, which are the vast majority, are filtered out before the windows run.
    """
    upcoming = silver.filter_upcoming(fixtures)
    active_seasons = broadcast_if_small(upcoming.select(SEASON_KEYS).distinct())
    form = with_form_as_of_kick_off(
        upcoming,
        silver.filter_finished(fixtures).join(active_seasons, SEASON_KEYS, "semi"),
        TEAM_KEYS,
        lambda history: with_form_columns(history, after_match=True),
        list(FORM_COLUMNS),
    )
    count_suffixes = ("wins", "draws", "losses", "unbeaten")
    count_columns = [name for name in FORM_FEATURES if name.endswith(count_suffixes)]
    return form.select(*FIXTURE_KEYS, *KICK_OFF_COLUMNS, *FORM_FEATURES).fillna(
        0, count_columns
    )


def build_feature_checks(
    features: DataFrame, partitions: DataFrame | None = None
) -> DataFrame:
    """Build a checks document per feature partition, including empty ones in `partitions`."""
    feature_columns = [name for name in features.columns if name not in FOLDER_KEYS]
    label = coalesce("label_1x2", lit(NULL_LABEL)).alias("label")
    label_counts = features.groupBy(*FOLDER_KEYS, label).agg(
        count("*").alias("matches"), F.sum("label_ou25").alias("overs")
    )
    partition_stats = label_counts.groupBy(FOLDER_KEYS).agg(
        expr("sum(matches) AS rows"),
        expr(
            "map_from_entries(sort_array(collect_list(struct(label, matches)))) AS labels"
        ),
        expr("sum(overs) / sum(matches) AS ou25_rate"),
    )
    if partitions is not None:
        partition_stats = partitions.select(FOLDER_KEYS).join(
            partition_stats, FOLDER_KEYS, "left"
        )

    def list_side_columns(side: str) -> list[str]:
        return [name for name in feature_columns if name.startswith(f"{side}_")][
            :MAX_LISTED_COLUMNS
        ]

    return partition_stats.select(
        *FOLDER_KEYS,
        expr("coalesce(rows, 0) AS rows"),
        lit(len(feature_columns)).cast("bigint").alias("cols"),
        expr("coalesce(labels, map()) AS label_1x2_counts"),
        "ou25_rate",
        *(lit(list_side_columns(side)).alias(f"some_{side}_cols") for side in SIDES),
    )


def diff_feature_tables(old_features: DataFrame, new_features: DataFrame) -> DataFrame:
    """Return the inserts, updates and deletes between two versions of the feature table.

    Each row has the fixture key, its `action`, flags for whether an update changed the labels or
    form, and the fixture's `new` row.
    """
    is_update = col("action") == "update"
    return (
        pair_versions(old_features, new_features, FIXTURE_KEYS)
        .withColumn(
            "action", change_kind(FEATURE_COLUMNS, "insert", "delete", "update")
        )
        .where("action IS NOT NULL")
        .select(
            *FIXTURE_KEYS,
            "action",
            (is_update & differs(LABEL_COLUMNS)).alias("label_changed"),
            (is_update & differs(FORM_FEATURES)).alias("form_changed"),
            "new",
        )
    )
