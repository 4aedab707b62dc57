SELECT table_name, split_part(table_name, '_', 1) AS layer, row_count
FROM (
    SELECT 'bronze_league_standing' AS table_name, count(*) AS row_count FROM bronze_league_standing
    UNION ALL SELECT 'bronze_teams_info', count(*) FROM bronze_teams_info
    UNION ALL SELECT 'bronze_clubs_info', count(*) FROM bronze_clubs_info
    UNION ALL SELECT 'bronze_players_details', count(*) FROM bronze_players_details
    UNION ALL SELECT 'bronze_top_scorers', count(*) FROM bronze_top_scorers
    UNION ALL SELECT 'bronze_managers_info', count(*) FROM bronze_managers_info
    UNION ALL SELECT 'bronze_season_info', count(*) FROM bronze_season_info
    UNION ALL SELECT 'silver_dim_clubs', count(*) FROM silver_dim_clubs
    UNION ALL SELECT 'silver_dim_managers', count(*) FROM silver_dim_managers
    UNION ALL SELECT 'silver_dim_players', count(*) FROM silver_dim_players
    UNION ALL SELECT 'silver_dim_season', count(*) FROM silver_dim_season
    UNION ALL SELECT 'silver_fact_league_standing', count(*) FROM silver_fact_league_standing
    UNION ALL SELECT 'silver_fact_top_scorers', count(*) FROM silver_fact_top_scorers
    UNION ALL SELECT 'gold_dim_clubs', count(*) FROM gold_dim_clubs
    UNION ALL SELECT 'gold_dim_season', count(*) FROM gold_dim_season
    UNION ALL SELECT 'gold_dim_managers', count(*) FROM gold_dim_managers
    UNION ALL SELECT 'gold_dim_players', count(*) FROM gold_dim_players
    UNION ALL SELECT 'gold_fact_top_scorers', count(*) FROM gold_fact_top_scorers
    UNION ALL SELECT 'gold_fact_league_standing', count(*) FROM gold_fact_league_standing
)
