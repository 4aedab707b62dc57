SELECT load_ts, team.id, team.name, team.shortName, team.tla AS TLA, team.crest, team.address,
    team.website, team.founded, team.clubColors, team.venue,
    list_sort(list_distinct(list(running.name))) AS runningCompetitions
FROM (SELECT load_ts, team, unnest(team.runningCompetitions) AS running FROM club_entries)
GROUP BY ALL
