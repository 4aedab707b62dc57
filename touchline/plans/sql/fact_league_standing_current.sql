SELECT f.club_id, manager_id, player_id, season_id, total_games_played, goal_difference, points,
    1 / count(*) OVER (PARTITION BY f.club_id) AS weight
FROM (
    SELECT * FROM overall_standings
    QUALIFY row_number() OVER (PARTITION BY club_id ORDER BY freshness DESC) = 1
) f
JOIN gold_dim_managers m ON m.club_id = f.club_id AND m.is_current
JOIN gold_dim_players p ON p.club_id = f.club_id AND p.is_current
