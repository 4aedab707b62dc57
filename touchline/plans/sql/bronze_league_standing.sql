SELECT doc_id, load_ts, entry.position, entry.team.id, entry.team.name, entry.team.shortName,
    entry.team.tla, entry.team.crest, entry.playedGames, entry.won, entry.draw, entry.lost,
    entry.points, entry.goalsFor, entry.goalsAgainst, entry.goalDifference
FROM standing_entries
