-- Without player_sk, whose values are free.
SELECT f.* EXCLUDE (ingestion_ts), (SELECT max(load_ts) FROM raw_scorers) AS updated_at,
    p.valid_from AS player_valid_from
FROM silver_fact_top_scorers f
JOIN gold_dim_players p ON p.player_id = f.player_id
