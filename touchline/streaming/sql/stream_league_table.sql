SELECT season_id, club_id, fetched_at,
    * EXCLUDE (season_id, club_id, load_ts, fetched_at, freshness)
FROM freshest_standings
