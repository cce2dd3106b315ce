-- uses: match_sides
WITH kept AS (
  SELECT a.league, a.season, a.fixture_id, b.win_int, b.gf, b.ga
  FROM match_sides a
  LEFT JOIN match_sides b
    ON b.team_id = a.team_id AND b.opp_id = a.opp_id AND b.fixture_ts_utc < a.fixture_ts_utc
  WHERE a.is_home
  QUALIFY row_number() OVER (
    PARTITION BY a.league, a.season, a.fixture_id
    ORDER BY b.fixture_ts_utc DESC, b.league DESC, b.season DESC, b.fixture_id DESC) <= 5
)
SELECT league, season, fixture_id, count(win_int) AS meetings,
       count(*) FILTER (win_int = 1) AS wins,
       count(*) FILTER (win_int = 0) AS draws, count(*) FILTER (win_int = -1) AS losses,
       coalesce(sum(gf), 0)::BIGINT AS gf_sum, coalesce(sum(ga), 0)::BIGINT AS ga_sum
FROM kept GROUP BY ALL
