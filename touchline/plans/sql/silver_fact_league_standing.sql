SELECT id AS club_id, playedGames AS total_games_played, won, draw, lost,
    goalsFor AS total_goals_scored, goalsAgainst AS total_goals_conceded,
    goalDifference AS goal_difference, points, load_ts
FROM bronze_league_standing
