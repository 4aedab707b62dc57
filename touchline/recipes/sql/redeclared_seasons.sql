SELECT season_id, season_name, season FROM gold_dim_season
