WITH newest AS (SELECT max(load_ts) FROM delivered_documents),
held AS (
    SELECT 'silver_dim_clubs' AS table_name, ingestion_ts AS load_ts, club_id AS id, NULL::VARCHAR AS hash
    FROM silver_dim_clubs
    WHERE ingestion_ts = (FROM newest) OR (SELECT max(load_ts) FROM raw_club_info) < (FROM newest)
    UNION ALL SELECT 'silver_dim_players', ingestion_ts, player_id, record_hash FROM silver_dim_players
    WHERE ingestion_ts = (FROM newest) OR (SELECT max(load_ts) FROM raw_player_details) < (FROM newest)
    UNION ALL SELECT 'silver_dim_managers', ingestion_ts, manager_id, record_hash FROM silver_dim_managers
    UNION ALL SELECT 'silver_dim_season', ingestion_ts, season_id, NULL FROM silver_dim_season
    UNION ALL SELECT 'silver_fact_league_standing', load_ts, club_id, NULL FROM silver_fact_league_standing
    UNION ALL SELECT 'silver_fact_top_scorers', ingestion_ts, player_id, NULL FROM silver_fact_top_scorers
)
SELECT table_name, load_ts, count(*) AS row_count, count(DISTINCT id) AS distinct_ids, min(hash) AS min_hash
FROM held
GROUP BY table_name, load_ts
