-- uses: item_texts
WITH cells AS (
  SELECT object_key, item_pos, league, season, column_name, text
  FROM item_texts UNPIVOT INCLUDE NULLS (text FOR column_name IN (
    fixture_date_utc, fixture_id, league_id, league_season, home_team_id, away_team_id,
    status_elapsed, goals_home, goals_away, score_ht_home, score_ht_away))
)
SELECT *,
       CASE WHEN column_name <> 'fixture_date_utc'
             AND regexp_full_match(text, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
            THEN TRY_CAST(text AS DECIMAL(38, 15)) END AS number,
       IF(number = floor(number), TRY_CAST(number AS BIGINT), NULL) AS whole,
       coalesce(number <> floor(number), false) AS fractional,
       CASE WHEN column_name = 'fixture_date_utc' AND regexp_full_match(text,
              '\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?(Z|[+-]\d\d:\d\d)?)?')
            THEN TRY_CAST(text AS TIMESTAMPTZ) END AS instant
FROM cells
