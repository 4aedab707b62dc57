SELECT player_id, coalesce(m.club_id, p.club_id) AS club_id
FROM silver_dim_players p
LEFT JOIN last_manual_entries m USING (player_id)
