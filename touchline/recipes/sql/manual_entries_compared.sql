SELECT entry_id, player_id,
    (m.club_id, m.player_name, m.position, m.date_of_birth, m.player_nationality) IS DISTINCT FROM
    (p.club_id, p.player_name, p.position, p.date_of_birth, p.player_nationality) AS differs
FROM manual_players m
JOIN silver_dim_players p USING (player_id)
