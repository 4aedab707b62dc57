SELECT * FROM gold_dim_clubs
