SELECT doc_id, load_ts, member.id AS player_id, member.name AS player_name, member.position,
    member.dateOfBirth AS date_of_birth, member.nationality, club_id, club_name
FROM squad_entries
