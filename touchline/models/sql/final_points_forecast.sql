-- The examples, without predicted_points.
SELECT season_id, club_id, games_played, points, max(games_played) OVER club AS final_games,
    arg_max(points, games_played) OVER club AS final_points, season_id % 4 = 0 AS held_out
FROM club_form
WHERE season_id IN (SELECT season.id FROM raw_standings WHERE season.winner IS NOT NULL)
WINDOW club AS (PARTITION BY season_id, club_id)
QUALIFY games_played < final_games
