SELECT grouping(competition_id, position, player_nationality)::INT AS grouping_level,
    competition_id, position, player_nationality, count(DISTINCT s.player_id) AS players,
    sum(goals)::BIGINT AS goals, sum(assists)::BIGINT AS assists,
    sum(penalties)::BIGINT AS penalties
FROM freshest_scorers s
LEFT JOIN gold_dim_players p ON p.player_id = s.player_id AND p.is_current
GROUP BY CUBE (competition_id, position, player_nationality)
HAVING count(*) > 0
