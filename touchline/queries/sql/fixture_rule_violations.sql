-- uses: current_silver
WITH clashes AS (
  SELECT *, EXISTS (SELECT 1 FROM current_silver b
                    WHERE b.league = a.league AND b.season = a.season
                      AND b.fixture_ts_utc = a.fixture_ts_utc
                      AND b.fixture_id IS DISTINCT FROM a.fixture_id
                      AND (a.home_team_id IN (b.home_team_id, b.away_team_id)
                           OR a.away_team_id IN (b.home_team_id, b.away_team_id))) AS clash
  FROM current_silver a
), judged AS (
  SELECT league, season, fixture_id, unnest([
    IF(fixture_id IS NULL, 'missing_id', NULL),
    IF(fixture_ts_utc IS NULL, 'missing_kickoff', NULL),
    IF(home_team_id IS NULL OR away_team_id IS NULL, 'missing_team', NULL),
    IF(home_team_id = away_team_id, 'self_fixture', NULL),
    IF(status_short = 'FT' AND goals_home + goals_away IS NULL, 'final_without_goals', NULL),
    IF(goals_home < 0 OR goals_away < 0, 'negative_goals', NULL),
    IF(goals_home - goals_away NOT BETWEEN -99 AND 100, 'margin_out_of_range', NULL),
    IF(score_ht_home > goals_home OR score_ht_away > goals_away, 'halftime_above_final', NULL),
    IF(league_id <> league OR league_season <> season, 'scope_mismatch', NULL),
    IF(clash, 'double_booked', NULL)]) AS rule
  FROM clashes
)
SELECT * FROM judged WHERE rule IS NOT NULL
