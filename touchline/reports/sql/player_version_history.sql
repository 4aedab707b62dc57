SELECT lookup_id, row_number() OVER (PARTITION BY lookup_id ORDER BY valid_from) AS version_no,
    player_id, p.player_name, valid_from, valid_to, is_current
FROM player_lookups
JOIN gold_dim_players p USING (player_id)
