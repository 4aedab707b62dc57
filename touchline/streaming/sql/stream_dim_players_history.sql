-- Without player_sk, whose values are free.
SELECT * FROM gold_dim_players
