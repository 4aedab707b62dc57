SELECT entry_id, entered_at, club_id, position, player_nationality, source FROM manual_players
