SELECT entry_id, date_of_birth > DATE '1940-01-01' AS plausible_birth,
    entered_at > TIMESTAMPTZ '2000-01-01 00:00:00+00' AS plausible_entry
FROM manual_players
