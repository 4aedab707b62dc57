-- Without manager_sk and player_sk, whose values are free.
SELECT f.* EXCLUDE (load_ts), (SELECT max(load_ts) FROM raw_standings) AS updated_at,
    m.manager_id, m.valid_from AS manager_valid_from,
    p.player_id, p.valid_from AS player_valid_from
FROM silver_fact_league_standing f
JOIN gold_dim_managers m ON m.club_id = f.club_id
JOIN gold_dim_players p ON p.club_id = f.club_id
