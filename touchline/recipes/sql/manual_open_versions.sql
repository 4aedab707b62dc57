SELECT player_id, entered_at AS valid_from, NULL::TIMESTAMPTZ AS valid_to FROM manual_players
