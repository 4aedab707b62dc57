-- Without player_sk, whose values are free.
SELECT * FROM silver_fact_top_scorers SEMI JOIN silver_dim_players USING (player_id)
