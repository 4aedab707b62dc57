SELECT table_name, load_ts, count(*) AS row_count, sum(is_current::INT)::BIGINT AS current_rows
FROM (
    SELECT 'gold_dim_players' AS table_name, valid_from AS load_ts, is_current FROM gold_dim_players
    UNION ALL SELECT 'gold_dim_managers', valid_from, is_current FROM gold_dim_managers
    UNION ALL SELECT 'bronze_managers_info', load_ts, NULL FROM bronze_managers_info
    UNION ALL SELECT 'silver_dim_season', ingestion_ts, NULL FROM silver_dim_season
    UNION ALL SELECT 'silver_fact_league_standing', load_ts, NULL FROM silver_fact_league_standing
    UNION ALL SELECT 'silver_fact_top_scorers', ingestion_ts, NULL FROM silver_fact_top_scorers
)
GROUP BY ALL
