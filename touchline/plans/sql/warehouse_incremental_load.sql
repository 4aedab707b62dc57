WITH newest AS (SELECT max(load_ts) FROM delivered_documents),
written AS (
    SELECT 'gold_dim_clubs' AS table_name, created_at, updated_at FROM gold_dim_clubs
    UNION ALL SELECT 'gold_dim_season', created_at, updated_at FROM gold_dim_season
    UNION ALL SELECT 'gold_dim_managers', valid_from, valid_to FROM gold_dim_managers
    UNION ALL SELECT 'gold_dim_players', valid_from, valid_to FROM gold_dim_players
)
SELECT table_name,
    count(*) FILTER (created_at < (FROM newest)) AS rows_before,
    count(*) FILTER (created_at = (FROM newest)) AS rows_inserted,
    count(*) FILTER (created_at < (FROM newest) AND updated_at = (FROM newest)) AS rows_updated,
    count(created_at) AS rows_after
FROM (
    VALUES ('gold_dim_clubs'), ('gold_dim_season'), ('gold_dim_managers'), ('gold_dim_players')
) AS dimensions (table_name)
LEFT JOIN written USING (table_name)
GROUP BY table_name
