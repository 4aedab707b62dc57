SELECT season_id, club_id, fetched_at, points FROM overall_standings
