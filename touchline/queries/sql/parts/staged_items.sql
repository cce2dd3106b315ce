SELECT DISTINCT * FROM staged_fixtures
