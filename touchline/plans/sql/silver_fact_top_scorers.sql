SELECT * EXCLUDE (season_id) FROM scorers_per_load
