SELECT season_id,
    rank() OVER (PARTITION BY season_id ORDER BY goals DESC, assists DESC) AS scorer_rank,
    s.player_id, player_name, position, s.club_id, football_club, goals, assists, penalties,
    if(matches > 0, goals / matches, NULL) AS goals_per_match
FROM freshest_scorers s
LEFT JOIN gold_dim_players p ON p.player_id = s.player_id AND p.is_current
LEFT JOIN gold_dim_clubs c ON c.club_id::BIGINT = s.club_id
QUALIFY scorer_rank <= 10
