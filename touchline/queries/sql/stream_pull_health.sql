-- uses: pulls
SELECT date_trunc('hour', fetched_at) AS hour_start, count(*) AS pulls,
       count(*) FILTER (http_status = 200) AS ok,
       count(*) FILTER (http_status = 429) AS throttled,
       count(*) FILTER (http_status IS NULL) AS no_answer,
       count(*) FILTER (http_status NOT IN (200, 429)) AS failed,
       coalesce(sum(strlen(body)), 0)::BIGINT AS body_bytes,
       count(DISTINCT (league, season)) FILTER (http_status = 200) AS seasons_ok
FROM pulls GROUP BY 1
