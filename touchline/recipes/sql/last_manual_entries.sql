SELECT player_id, club_id FROM manual_players
WHERE player_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY player_id ORDER BY entered_at DESC, entry_id DESC) = 1
