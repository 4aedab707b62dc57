SELECT doc_id, team.id AS club_id,
    unnest(if(len(team.runningCompetitions) > 0, team.runningCompetitions, [NULL])).name
        AS competition
FROM (SELECT doc_id, unnest(if(len(teams) > 0, teams, [NULL])) AS team FROM raw_club_info)
