SELECT found.layer, found.league::BIGINT AS league, found.season::BIGINT AS season,
       string_split(found.rest, '/') AS segments, size_bytes
FROM (SELECT size_bytes,
             regexp_extract(object_key,
             '(?s)^(\w+)/fixtures/league=(\d{1,18})/season=(\d{1,18})/(.*)',
                            ['layer', 'league', 'season', 'rest']) AS found
      FROM lake_objects)
WHERE found.layer IN ('bronze', 'silver', 'features')
