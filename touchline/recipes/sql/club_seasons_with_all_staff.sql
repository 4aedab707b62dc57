SELECT DISTINCT club_id, season_id, points, manager_id, player_id
FROM freshest_standings
JOIN gold_dim_managers USING (club_id)
JOIN gold_dim_players USING (club_id)
