WITH newest AS (SELECT max(load_ts) FROM delivered_documents),
runs AS (
    SELECT 1 AS run_no, max(load_ts) AS clock FROM delivered_documents WHERE load_ts < (FROM newest)
    UNION ALL SELECT 2, (FROM newest)
),
by_load AS (
    SELECT 'gold_dim_players' AS table_name, player_id AS id, club_id, valid_from, valid_to,
        to_json((club_id, player_name, position, date_of_birth, player_nationality)) AS tracked
    FROM gold_dim_players
    UNION ALL SELECT 'gold_dim_managers', manager_id, club_id, valid_from, valid_to, to_json((
        club_id, manager_name, date_of_birth, manager_nationality, contract_start_date, contract_end_date))
    FROM gold_dim_managers
),
-- A run sees each person as they stood at its clock.
opened AS (
    SELECT table_name, id, club_id, run_no AS opened_in, clock AS since
    FROM by_load JOIN runs ON valid_from <= clock AND (valid_to IS NULL OR clock < valid_to)
    QUALIFY tracked IS DISTINCT FROM lag(tracked) OVER (PARTITION BY table_name, id ORDER BY run_no)
),
versions AS (
    SELECT run_no, table_name, id, club_id, since, concat(id, '/', opened_in) AS sk,
        opened_in < max(opened_in) OVER (PARTITION BY run_no, table_name, id) AS closed
    FROM opened JOIN runs ON opened_in <= run_no
),
published AS (
    SELECT run_no, table_name, id::VARCHAR AS id, closed, since FROM versions
    UNION ALL SELECT run_no, 'gold_dim_clubs', club_id, NULL, NULL
    FROM gold_dim_clubs JOIN runs ON created_at <= clock
    UNION ALL SELECT run_no, 'gold_dim_season', season_id::VARCHAR, NULL, NULL
    FROM gold_dim_season JOIN runs ON created_at <= clock
    UNION ALL SELECT r.run_no, 'gold_fact_top_scorers', sk, NULL, NULL
    FROM silver_fact_top_scorers f JOIN runs r ON ingestion_ts <= clock
    JOIN versions p ON p.run_no = r.run_no AND p.table_name = 'gold_dim_players' AND p.id = f.player_id
    UNION ALL SELECT r.run_no, 'gold_fact_league_standing', m.sk, NULL, NULL
    FROM silver_fact_league_standing f JOIN runs r ON load_ts <= clock
    JOIN versions m ON m.run_no = r.run_no AND m.table_name = 'gold_dim_managers' AND m.club_id = f.club_id
    JOIN versions p ON p.run_no = r.run_no AND p.table_name = 'gold_dim_players' AND p.club_id = f.club_id
)
SELECT run_no, table_name, count(id) AS row_count, count(DISTINCT id) AS distinct_ids,
    if(table_name IN ('gold_dim_managers', 'gold_dim_players'), count(*) FILTER (closed), NULL) AS closed_rows,
    max(since) AS newest_version
FROM (
    SELECT run_no, unnest(['gold_dim_clubs', 'gold_dim_season', 'gold_dim_managers', 'gold_dim_players',
        'gold_fact_top_scorers', 'gold_fact_league_standing']) AS table_name
    FROM runs
)
LEFT JOIN published USING (run_no, table_name)
GROUP BY run_no, table_name
