-- uses: item_texts, item_values
WITH readings AS (
  SELECT object_key, item_pos, map(list(column_name), list(whole)) AS v,
         max(instant) AS fixture_ts_utc, bool_or(fractional) AS has_fraction
  FROM item_values GROUP BY ALL
)
SELECT * EXCLUDE (v) REPLACE (
         v['fixture_id'] AS fixture_id, v['league_id'] AS league_id,
         v['league_season'] AS league_season, v['status_elapsed'] AS status_elapsed,
         v['home_team_id'] AS home_team_id, v['away_team_id'] AS away_team_id,
         v['goals_home'] AS goals_home, v['goals_away'] AS goals_away,
         v['score_ht_home'] AS score_ht_home, v['score_ht_away'] AS score_ht_away)
FROM item_texts JOIN readings USING (object_key, item_pos)
