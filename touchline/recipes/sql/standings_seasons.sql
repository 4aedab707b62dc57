SELECT doc_id, competition_id, season.id AS season_id, season.currentMatchday AS matchday
FROM raw_standings
