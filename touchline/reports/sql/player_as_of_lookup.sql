SELECT lookup_id, l.player_id, as_of, valid_from IS NOT NULL AS found, club_id, p.player_name,
    position, date_of_birth, player_nationality, valid_from
FROM player_lookups l
LEFT JOIN gold_dim_players p ON p.player_id = l.player_id AND if(
    as_of IS NULL, is_current, valid_from <= as_of AND as_of < coalesce(valid_to, 'infinity')
)
WHERE l.player_id IS NOT NULL
