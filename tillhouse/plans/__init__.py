"""Jobs that build multiple tables in dependency order and report the results."""
