SELECT * EXCLUDE (load_ts) FROM silver_fact_league_standing
