-- uses: bronze_silver, current_silver
WITH paired AS (
  SELECT league, season, b.dt AS bronze_dt, s.dt AS silver_dt,
         (b.fixture_ts_utc, b.home_team_id, b.away_team_id, b.status_short, b.goals_home,
         b.goals_away)
         IS NOT DISTINCT FROM
         (s.fixture_ts_utc, s.home_team_id, s.away_team_id, s.status_short, s.goals_home,
         s.goals_away)
           AS same
  FROM bronze_silver b FULL JOIN current_silver s USING (league, season, fixture_id)
  WHERE fixture_id IS NOT NULL
)
SELECT league, season, max(p.bronze_dt) AS bronze_dt, max(p.silver_dt) AS silver_dt,
       count(*) FILTER (p.silver_dt IS NULL) AS only_bronze,
       count(*) FILTER (p.bronze_dt IS NULL) AS only_silver,
       count(p.bronze_dt || p.silver_dt) FILTER (same) AS agreeing,
       count(p.bronze_dt || p.silver_dt) FILTER (NOT same) AS differing
FROM paired p GROUP BY 1, 2
