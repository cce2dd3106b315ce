-- uses: current_features
WITH long AS (
  SELECT * FROM (SELECT season, COLUMNS('_l5_|_streak_')::DOUBLE FROM current_features)
  UNPIVOT (value FOR feature IN (COLUMNS(* EXCLUDE (season))))
), totals AS (
  SELECT season, feature, count(*) AS n, avg(value) AS mean FROM long GROUP BY ALL
), counted AS (
  SELECT season, feature, value, count(*) AS n FROM long GROUP BY ALL
), shares AS (
  SELECT season, feature, cut, sum(IF(value <= cut, n, 0)) / sum(n) AS share
  FROM counted JOIN (SELECT DISTINCT feature, value AS cut FROM counted) USING (feature)
  GROUP BY ALL
), distances AS (
  SELECT a.season, a.feature, max(abs(a.share - b.share)) AS ks_distance
  FROM shares a JOIN shares b ON (a.season - 1, a.feature, a.cut) = (b.season, b.feature, b.cut)
  GROUP BY ALL
)
SELECT a.season, a.feature, a.n AS value_count, b.n AS previous_count,
       a.mean, b.mean AS previous_mean, ks_distance
FROM distances JOIN totals a USING (season, feature)
JOIN totals b ON b.season = a.season - 1 AND b.feature = a.feature
