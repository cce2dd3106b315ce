-- uses: current_features
SELECT league, season, count(*) AS row_count, 47::BIGINT AS column_count,
       count(*) FILTER (label_1x2 = '1') AS label_1_rows,
       count(*) FILTER (label_1x2 = 'X') AS label_x_rows,
       count(*) FILTER (label_1x2 = '2') AS label_2_rows,
       count(*) FILTER (label_1x2 IS NULL) AS label_null_rows,
       avg(label_ou25) AS ou25_rate,
       ['home_team_id', 'home_team', 'home_fixture_ts_utc', 'home_l5_gf_avg', 'home_l5_ga_avg',
        'home_l5_points_avg', 'home_l5_win_rate', 'home_l5_wins'] AS some_home_cols,
       ['away_team_id', 'away_team', 'away_fixture_ts_utc', 'away_l5_gf_avg', 'away_l5_ga_avg',
        'away_l5_points_avg', 'away_l5_win_rate', 'away_l5_wins'] AS some_away_cols
FROM current_features GROUP BY 1, 2
