SELECT season_id, club_id, total_games_played AS games_played, load_ts, points,
    total_games_played - lag(total_games_played, 1, 0) OVER season AS games,
    points - lag(points, 1, 0) OVER season AS points_gained,
    total_goals_scored - lag(total_goals_scored, 1, 0) OVER season AS goals_scored,
    total_goals_conceded - lag(total_goals_conceded, 1, 0) OVER season AS goals_conceded,
    points_gained / games AS points_per_game
FROM (
    SELECT * FROM overall_standings
    WHERE total_games_played > 0 AND points IS NOT NULL
        AND total_goals_scored IS NOT NULL AND total_goals_conceded IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY season_id, club_id, total_games_played ORDER BY freshness DESC
    ) = 1
)
WINDOW season AS (PARTITION BY season_id, club_id ORDER BY total_games_played)
