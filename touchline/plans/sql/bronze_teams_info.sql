SELECT load_ts, team.id, team.name, team.shortName, team.tla, team.crest, team.founded,
    team.venue, team.address, team.website, team.coach.name AS coach, team.coach.nationality,
    list_sort(list_filter(list(member.name), lambda n: n IS NOT NULL)) AS players
FROM (SELECT load_ts, team, unnest(team.squad) AS member FROM team_entries)
GROUP BY 1, 2, 3, 4, 5, 6, 7, 8, 9, 10, 11, 12
