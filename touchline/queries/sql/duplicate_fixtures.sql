-- uses: current_silver
WITH RECURSIVE listed AS (
  SELECT league, season, fixture_id, home_team_id, epoch_us(fixture_ts_utc) AS kick_off,
         list_sort([home_team_id, away_team_id]) AS pair
  FROM current_silver
  WHERE fixture_id IS NOT NULL AND fixture_ts_utc IS NOT NULL AND home_team_id <> away_team_id
), links AS (
  SELECT league, season, a.fixture_id AS member, b.fixture_id AS neighbour
  FROM listed a JOIN listed b USING (league, season, pair)
  WHERE abs(a.kick_off - b.kick_off) <= 86400e6
), reached AS (
  SELECT league, season, fixture_id, fixture_id AS member FROM listed
  UNION
  SELECT league, season, fixture_id, neighbour
  FROM reached JOIN links USING (league, season, member)
), grouped AS (
  SELECT league, season, fixture_id, min(member) AS canonical_id, count(*) AS group_size
  FROM reached GROUP BY ALL HAVING group_size > 1
)
SELECT g.*, own.home_team_id <> canonical.home_team_id AS sides_swapped
FROM grouped g
JOIN listed own USING (league, season, fixture_id)
JOIN listed canonical
  ON canonical.league = g.league AND canonical.season = g.season
    AND canonical.fixture_id = canonical_id
