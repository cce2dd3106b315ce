-- uses: sides
SELECT a.league, a.season, a.fixture_id, a.is_home, a.team_id,
       a.n - 1 - max(IF(b.win_int <> 1, b.n, 0)) AS win_run,
       a.n - 1 - max(IF(b.win_int = -1, b.n, 0)) AS unbeaten_run,
       a.n - 1 - max(IF(b.win_int <> -1, b.n, 0)) AS loss_run,
       a.n - 1 - max(IF(b.win_int = 1, b.n, 0)) AS winless_run
FROM sides a
LEFT JOIN sides b ON b.league = a.league AND b.season = a.season AND b.team_id = a.team_id
  AND b.n < a.n
GROUP BY 1, 2, 3, 4, 5, a.n
