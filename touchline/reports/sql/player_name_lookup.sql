SELECT lookup_id, p.* EXCLUDE (ingestion_ts, source, record_hash)
FROM player_lookups l
JOIN gold_dim_players p ON p.player_name = lower(trim(l.player_name, ' '))
WHERE p.player_name <> ''
