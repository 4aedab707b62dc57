SELECT doc_id, load_ts, team.coach.id AS manager_id, team.id AS club_id,
    team.coach.name AS manager_name, team.coach.dateOfBirth AS date_of_birth,
    team.coach.nationality, team.coach.contract.start AS contract_start_date,
    team.coach.contract.until AS contract_end_date
FROM team_entries
