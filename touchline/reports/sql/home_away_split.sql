SELECT h.season.id AS season_id, h.entry.team.id AS club_id,
    h.entry.playedGames AS home_games, h.entry.points AS home_points,
    h.entry.goalsFor AS home_goals,
    a.entry.playedGames AS away_games, a.entry.points AS away_points,
    a.entry.goalsFor AS away_goals,
    if(home_games > 0 AND away_games > 0, home_points / home_games - away_points / away_games, NULL)
        AS home_advantage
FROM standing_entries h
JOIN standing_entries a ON a.doc_id = h.doc_id AND a.entry.team.id = h.entry.team.id
WHERE h.type = 'HOME' AND a.type = 'AWAY' AND h.season.id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY season_id, club_id
    ORDER BY h.fetched_at DESC, h.doc_id DESC,
        h.outer_no DESC, h.inner_no DESC, a.outer_no DESC, a.inner_no DESC
) = 1
