-- uses: current_silver
WITH listed AS (
  SELECT *, (home_team_id, away_team_id) AS pairing,
         count(*) OVER (PARTITION BY league, season, home_team_id, away_team_id) AS copies
  FROM current_silver WHERE home_team_id <> away_team_id
), loads AS (
  SELECT league, season, count(*) AS teams, min(n) AS fewest, max(n) AS most
  FROM (SELECT league, season, team, count(*) AS n
        FROM (SELECT league, season, unnest([home_team_id, away_team_id]) AS team FROM listed)
        GROUP BY ALL)
  GROUP BY ALL
)
SELECT league, season, teams, teams * (teams - 1) AS expected_pairings,
       count(DISTINCT pairing) AS listed_pairings,
       expected_pairings - listed_pairings AS missing_pairings,
       count(DISTINCT pairing) FILTER (copies > 1) AS repeated_pairings,
       count(DISTINCT pairing) FILTER (status_short = 'FT') AS finished_pairings,
       fewest AS min_team_fixtures, most AS max_team_fixtures,
       missing_pairings = 0 AND repeated_pairings = 0 AS complete
FROM listed JOIN loads USING (league, season) GROUP BY league, season, teams, fewest, most
