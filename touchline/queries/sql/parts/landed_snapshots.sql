-- uses: landed
SELECT object_key, league, season, dt, encode('{"data":' || body || '}') AS body FROM landed
