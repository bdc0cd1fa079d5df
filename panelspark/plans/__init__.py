"""Jobs that take each source from raw to gold and join them into the analytic base table."""
