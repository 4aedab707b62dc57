WITH newest AS (SELECT max(load_ts) FROM raw_player_details),
compared AS (
    SELECT player_id, t.record_hash AS old_hash, s.record_hash AS new_hash, list_filter([
        if(t.club_id IS DISTINCT FROM s.club_id, 'club_id', NULL),
        if(t.player_name IS DISTINCT FROM s.player_name, 'player_name', NULL),
        if(t.position IS DISTINCT FROM s.position, 'position', NULL),
        if(t.date_of_birth IS DISTINCT FROM s.date_of_birth, 'date_of_birth', NULL),
        if(t.player_nationality IS DISTINCT FROM s.player_nationality, 'player_nationality', NULL)
    ], lambda name: name IS NOT NULL) AS differing
    FROM (
        SELECT * FROM gold_dim_players
        WHERE valid_from < (FROM newest) AND (is_current OR valid_to = (FROM newest))
    ) t
    FULL JOIN (SELECT * FROM players_per_load WHERE load_ts = (FROM newest)) s USING (player_id)
)
SELECT player_id,
    CASE
        WHEN old_hash IS NULL THEN 'insert'
        WHEN new_hash IS NULL THEN 'absent'
        WHEN len(differing) > 0 THEN 'change'
        ELSE 'keep'
    END AS action,
    if(action = 'change', differing, []) AS changed_columns, old_hash, new_hash
FROM compared
