SELECT player_id, club_id, player_name, position, date_of_birth, player_nationality,
    load_ts AS valid_from, NULL::TIMESTAMPTZ AS valid_to, true AS is_current,
    load_ts AS ingestion_ts, 'football-data.org' AS source, record_hash
FROM players_per_load
QUALIFY load_ts = max(load_ts) OVER (PARTITION BY player_id)
