SELECT manager_id,
    row_number() OVER (PARTITION BY manager_id ORDER BY valid_from)::INT AS version_no,
    club_id, valid_from, valid_to
FROM gold_dim_managers
