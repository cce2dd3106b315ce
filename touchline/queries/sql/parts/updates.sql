SELECT DISTINCT * FROM fixture_updates
