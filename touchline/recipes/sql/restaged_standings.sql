SELECT * FROM silver_fact_league_standing
