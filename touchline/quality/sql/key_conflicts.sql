SELECT 'player' AS entity, load_ts, player_id AS entity_id, count(*) AS entries,
    count(DISTINCT (club_id, player_name, position, date_of_birth, player_nationality)) AS variants,
    list_sort(list_distinct(list(club_id))) AS club_ids
FROM cleaned_players
GROUP BY ALL
HAVING variants > 1
UNION ALL
SELECT 'manager', load_ts, manager_id, count(*),
    count(DISTINCT (
        club_id, manager_name, date_of_birth, manager_nationality,
        contract_start_date, contract_end_date
    )) AS variants,
    list_sort(list_distinct(list(club_id)))
FROM cleaned_managers
GROUP BY ALL
HAVING variants > 1
