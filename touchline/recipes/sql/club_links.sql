SELECT DISTINCT team.id, trim(team.tla, ' ') AS TLA, trim(team.crest, ' ') AS crest,
    trim(team.website, ' ') AS website
FROM club_entries
