-- Without file_no, since where the files are cut is free.
SELECT player_id, club_id, valid_from, valid_to, is_current, record_hash FROM gold_dim_players
