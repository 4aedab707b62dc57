-- The entries of the overall tables that name their season and club.
SELECT season.id AS season_id, entry.team.id AS club_id, entry.position AS position,
    entry.playedGames AS total_games_played, entry.won AS won, entry.draw AS draw,
    entry.lost AS lost, entry.goalsFor AS total_goals_scored,
    entry.goalsAgainst AS total_goals_conceded, entry.goalDifference AS goal_difference,
    entry.points AS points, load_ts, fetched_at,
    (fetched_at, doc_id, outer_no, inner_no) AS freshness
FROM standing_entries
WHERE type = 'TOTAL' AND season.id IS NOT NULL AND entry.team.id IS NOT NULL
