SELECT f.season_id, season_name, f.club_id, football_club,
    rank() OVER (
        PARTITION BY f.season_id
        ORDER BY points DESC NULLS LAST, goal_difference DESC NULLS LAST,
            total_goals_scored DESC NULLS LAST
    ) AS table_rank,
    position AS reported_position,
    f.* EXCLUDE (season_id, club_id, position, load_ts, fetched_at, freshness)
FROM freshest_standings f
LEFT JOIN gold_dim_season s ON s.season_id = f.season_id
LEFT JOIN gold_dim_clubs c ON c.club_id::BIGINT = f.club_id
