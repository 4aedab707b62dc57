SELECT manager_id, club_id, contract_end_date FROM silver_dim_managers
