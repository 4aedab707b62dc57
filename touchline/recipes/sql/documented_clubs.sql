SELECT doc_id, team.id AS club_id, outer_no::INT AS place FROM club_entries
