WITH cells AS (
    SELECT player_id, valid_from, valid_to, record_hash,
        unnest(['club_id', 'player_name', 'position', 'date_of_birth', 'player_nationality'])
            AS column_name,
        unnest([
            club_id::VARCHAR, player_name, position, date_of_birth::VARCHAR, player_nationality
        ]) AS value
    FROM gold_dim_players
)
SELECT player_id, b.valid_from AS changed_at, column_name, a.value AS old_value,
    b.value AS new_value, a.record_hash <> b.record_hash AS hash_changed
FROM cells a
JOIN cells b USING (player_id, column_name)
WHERE a.valid_to = b.valid_from AND a.value IS DISTINCT FROM b.value
