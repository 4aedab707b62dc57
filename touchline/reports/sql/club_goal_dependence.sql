SELECT season_id, club_id, total_goals_scored AS club_goals, count(player_id) AS listed_scorers,
    coalesce(sum(goals), 0)::BIGINT AS listed_goals,
    first(player_id ORDER BY goals DESC, player_id) AS top_player_id, max(goals) AS top_goals,
    if(total_goals_scored > 0, max(goals) / total_goals_scored, NULL) AS top_share
FROM freshest_standings
LEFT JOIN freshest_scorers USING (season_id, club_id)
GROUP BY season_id, club_id, total_goals_scored
