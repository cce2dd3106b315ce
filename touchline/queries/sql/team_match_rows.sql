-- uses: sides
SELECT a.league, a.season, a.fixture_id, a.is_home, a.team_id, a.opp_id, a.fixture_ts_utc,
       a.gf, a.ga, a.win_int, a.n AS match_number,
       b.gf AS prev_gf, b.ga AS prev_ga, b.win_int AS prev_win_int
FROM sides a
LEFT JOIN sides b
  ON b.league = a.league AND b.season = a.season AND b.team_id = a.team_id AND b.n = a.n - 1
