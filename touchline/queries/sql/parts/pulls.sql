SELECT DISTINCT *, strftime(fetched_at, '%Y-%m-%d') AS dt,
       CASE WHEN http_status IS NULL THEN 'no_answer'
            WHEN http_status <> 200 THEN 'http_error'
            WHEN json_valid(body) THEN 'landed'
            ELSE 'bad_body' END AS outcome,
       IF(outcome = 'landed', body, NULL) AS answer,
       IF(json_type(answer, '$.response') = 'ARRAY',
          json_array_length(answer, '$.response')::BIGINT, NULL) AS item_count,
       IF(outcome = 'landed', NULL, left(body, 300)) AS detail
FROM api_pulls
