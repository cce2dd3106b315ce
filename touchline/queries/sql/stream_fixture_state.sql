-- uses: updates, states
SELECT league, season, fixture_id, states.* EXCLUDE (league, season, fixture_id, received_at),
       updates_seen, first_fetched_at
FROM states
JOIN (SELECT league, season, fixture_id, count(*) AS updates_seen,
             min(fetched_at) AS first_fetched_at
      FROM updates GROUP BY ALL) USING (league, season, fixture_id)
