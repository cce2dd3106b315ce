-- uses: item_texts=staged_items, typed_items
SELECT t.league, t.season, t.dt, t.fixture_id, object_key, item_pos,
       s.status_short, s.goals_home, s.goals_away,
       count(*) OVER fixture AS versions,
       count(DISTINCT (s.status_short, s.goals_home, s.goals_away)) OVER fixture > 1 AS conflicting
FROM typed_items t JOIN item_texts s USING (object_key, item_pos)
WINDOW fixture AS (PARTITION BY t.league, t.season, t.dt, t.fixture_id)
QUALIFY row_number() OVER (fixture ORDER BY object_key DESC, item_pos DESC) = 1
