-- Without player_sk, whose values are free.
SELECT * FROM gold_dim_players
UNION ALL BY NAME
SELECT * EXCLUDE (entry_id, entered_at),
    entered_at AS valid_from, entered_at AS ingestion_ts, true AS is_current
FROM manual_players
