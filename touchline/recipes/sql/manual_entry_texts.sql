SELECT entry_id, concat_ws(
    '||', player_id, club_id, player_name, position, date_of_birth, player_nationality
) AS hashed_text
FROM manual_players
