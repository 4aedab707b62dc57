SELECT t.* EXCLUDE (arriving)
FROM manager_postings t
JOIN manager_postings s ON s.manager_id = t.manager_id AND s.arriving AND NOT t.arriving
WHERE (t.club_id, t.contract_end_date) IS DISTINCT FROM (s.club_id, s.contract_end_date)
