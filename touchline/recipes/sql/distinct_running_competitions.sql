SELECT doc_id, id,
    list_filter(names, lambda name, n: list_position(names, name) = n) AS competitions
FROM (SELECT doc_id, team.id, [c.name FOR c IN team.runningCompetitions] AS names FROM club_entries)
