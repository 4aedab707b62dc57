-- Every coach with an id, cleaned and fingerprinted.
SELECT *, sha256(concat_ws(
    '||', manager_id, manager_name, manager_nationality, date_of_birth,
    contract_start_date, contract_end_date, club_id
)) AS record_hash
FROM (
    SELECT team.coach.id AS manager_id, team.id AS club_id,
        lower(trim(team.coach.name, ' ')) AS manager_name,
        born.date AS date_of_birth,
        lower(trim(team.coach.nationality, ' ')) AS manager_nationality,
        starts.date AS contract_start_date,
        ends.date AS contract_end_date,
        load_ts, fetched_at, doc_id, outer_no
    FROM team_entries
    LEFT JOIN parsed_dates born ON born.text = team.coach.dateOfBirth
    LEFT JOIN parsed_dates starts ON starts.text = team.coach.contract.start
    LEFT JOIN parsed_dates ends ON ends.text = team.coach.contract.until
    WHERE team.coach.id IS NOT NULL
)
