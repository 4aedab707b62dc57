SELECT fact, dimension, missing_id, count(*) AS row_count,
    min(load_ts) AS first_load_ts, max(load_ts) AS last_load_ts
FROM (
    SELECT 'top_scorers' AS fact, 'players' AS dimension,
        player_id AS missing_id, ingestion_ts AS load_ts
    FROM silver_fact_top_scorers ANTI JOIN gold_dim_players USING (player_id)
    UNION ALL
    SELECT 'top_scorers', 'clubs', club_id, ingestion_ts
    FROM silver_fact_top_scorers f ANTI JOIN gold_dim_clubs c ON c.club_id::BIGINT = f.club_id
    UNION ALL
    SELECT 'league_standing', 'managers', club_id, load_ts
    FROM silver_fact_league_standing ANTI JOIN gold_dim_managers USING (club_id)
    UNION ALL
    SELECT 'league_standing', 'players', club_id, load_ts
    FROM silver_fact_league_standing ANTI JOIN gold_dim_players USING (club_id)
    UNION ALL
    SELECT 'league_standing', 'clubs', club_id, load_ts
    FROM silver_fact_league_standing f ANTI JOIN gold_dim_clubs c ON c.club_id::BIGINT = f.club_id
)
GROUP BY ALL
