SELECT s.club_id, football_club, s.manager_id, manager_name, contract_end_date,
    contract_end_date - (SELECT max(load_ts) AT TIME ZONE 'UTC' FROM raw_teams)::DATE AS days_left
FROM manager_spells s
JOIN gold_dim_managers m ON m.manager_id = s.manager_id AND m.is_current
LEFT JOIN gold_dim_clubs c ON c.club_id::BIGINT = s.club_id
WHERE spell_end IS NULL AND days_left <= 365
