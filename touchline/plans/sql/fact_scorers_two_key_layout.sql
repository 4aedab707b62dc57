-- Without file_no, since which row goes where is free.
SELECT * FROM silver_fact_top_scorers
