SELECT manager_id, manager_name, club_id FROM gold_dim_managers WHERE is_current
