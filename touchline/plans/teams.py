"""The team dimension and connected components of teams, derived from fixtures."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, expr

from touchline.operators.components import connected_components
from touchline.operators.sides import explode_appearances
from touchline.operators.sizing import broadcast_if_small
from touchline.workspace import materialize


def build_team_dimension(fixtures: DataFrame) -> DataFrame:
    """Build one row per team: latest name, name variant count, usual venue and active date range."""
    appearances = fixtures.selectExpr(
        "league",
        "fixture_ts_utc",
        "stack(2, home_team_id, home_team, away_team_id, away_team) AS (team_id, name)",
    ).where("team_id IS NOT NULL")
    name_variants = appearances.groupBy("team_id", "league", "name").agg(
        count("*").alias("appearances"),
        F.min("fixture_ts_utc").alias("first_seen"),
        F.max("fixture_ts_utc").alias("last_seen"),
    )
    recency_order = "struct(last_seen IS NULL, -unix_micros(last_seen), name)"
    teams = name_variants.groupBy("team_id").agg(
        expr(f"min_by(name, IF(name IS NULL, NULL, {recency_order})) AS team_name"),
        expr("count(DISTINCT lower(trim(name))) AS name_variants"),
        F.sum("appearances").alias("appearances"),
        count_distinct("league").alias("leagues"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
    )
    home_venues = (
        fixtures.dropna(subset=["home_team_id", "venue_name"])
        .groupBy(col("home_team_id").alias("team_id"), "venue_name")
        .count()
        .groupBy("team_id")
        .agg(expr("min_by(venue_name, struct(-count, venue_name)) AS home_venue"))
    )
    return teams.join(home_venues, "team_id", "left").select(
        *("team_id", "team_name", "name_variants", "home_venue"),
        *("appearances", "leagues", "first_seen", "last_seen"),
    )


def find_team_components(matches: DataFrame) -> DataFrame:
    """Find connected components of the match graph, each identified by its smallest team id."""
    pairs = explode_appearances(matches, []).selectExpr(
        "team_id AS node", "opp_id AS neighbour"
    )
    edges = materialize(pairs.distinct()).rows
    members = connected_components(edges)
    components = members.groupBy("component").agg(
        F.min("node").alias("component_id"), count("*").alias("component_size")
    )
    return (
        members.join(edges.groupBy("node").count(), "node")
        .join(broadcast_if_small(components), "component")
        .selectExpr(
            "node AS team_id", "component_id", "component_size", "count AS opponents"
        )
    )
