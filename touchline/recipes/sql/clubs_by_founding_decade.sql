SELECT (floor(founded / 10) * 10)::INT AS decade, count(*) AS clubs FROM gold_dim_clubs GROUP BY ALL
