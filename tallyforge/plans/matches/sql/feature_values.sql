UNPIVOT (SELECT COLUMNS('^dif_') FROM football_matches) ON COLUMNS(*) INTO NAME feature VALUE value
