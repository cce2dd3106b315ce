-- uses: current_features
SELECT season, feature, count(value) AS value_count, count(*) - count(value) AS null_count,
       avg(value) AS mean, stddev_samp(value) AS std, min(value) AS min_value,
       quantile_cont(value, 0.25) AS p25, median(value) AS p50, quantile_cont(value, 0.75) AS p75,
       max(value) AS max_value
FROM (SELECT season, COLUMNS('_l5_|_streak_')::DOUBLE FROM current_features)
UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE (season))))
GROUP BY 1, 2
