SELECT doc_id, load_ts, t.season.id AS season_id, competition.name AS season_name,
    filters.season AS season, t.season.startDate AS season_start_date,
    t.season.endDate AS season_end_date, t.season.currentMatchday AS current_matchday,
    t.season.winner AS winner
FROM raw_teams t
