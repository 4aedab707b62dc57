-- The points, without style.
SELECT season_id, club_id, total_goals_scored / total_games_played AS scored_per_game,
    total_goals_conceded / total_games_played AS conceded_per_game
FROM freshest_standings
WHERE total_games_played >= 5
    AND total_goals_scored IS NOT NULL AND total_goals_conceded IS NOT NULL
