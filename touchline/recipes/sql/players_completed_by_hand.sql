SELECT player_id, club_id FROM silver_dim_players
UNION ALL
SELECT * FROM last_manual_entries ANTI JOIN silver_dim_players USING (player_id)
