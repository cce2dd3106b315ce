-- uses: pulls
SELECT league, season, count(*) AS calls,
       count(*) FILTER (outcome <> 'landed') AS failed_calls,
       max(fetched_at) AS last_call_at,
       max(fetched_at) FILTER (outcome = 'landed') AS last_landed_at,
       max(fetched_at) FILTER (item_count > 0 OR json_array_length(answer) > 0) AS last_items_at,
       CASE WHEN last_landed_at IS NULL THEN 'never_landed'
            WHEN last_items_at::DATE IS DISTINCT FROM last_landed_at::DATE THEN 'latest_day_empty'
            WHEN last_call_at > last_landed_at THEN 'last_call_failed'
            ELSE 'ok' END AS verdict
FROM pulls
GROUP BY league, season
