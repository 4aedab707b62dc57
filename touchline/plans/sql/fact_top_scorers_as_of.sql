-- Without player_sk, whose values are free.
SELECT f.*, p.valid_from AS player_valid_from, p.club_id AS registered_club_id
FROM scorers_per_load f
ASOF LEFT JOIN gold_dim_players p ON p.player_id = f.player_id AND f.ingestion_ts >= p.valid_from
