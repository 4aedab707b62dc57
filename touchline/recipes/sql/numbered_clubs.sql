-- Without club_sk, whose values are free.
SELECT club_id::BIGINT AS club_id, football_club FROM gold_dim_clubs
