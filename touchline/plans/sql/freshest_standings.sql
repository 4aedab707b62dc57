SELECT * FROM overall_standings
QUALIFY row_number() OVER (PARTITION BY season_id, club_id ORDER BY freshness DESC) = 1
