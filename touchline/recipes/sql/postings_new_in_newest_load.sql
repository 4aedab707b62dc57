SELECT * EXCLUDE (arriving) FROM manager_postings
QUALIFY bool_and(arriving) OVER (PARTITION BY manager_id)
