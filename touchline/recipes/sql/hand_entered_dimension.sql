-- Without player_sk, whose values are free.
SELECT * FROM dim_players_manual_insert EXCEPT ALL SELECT * FROM gold_dim_players
