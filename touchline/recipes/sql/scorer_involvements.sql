SELECT *, goals - penalties AS open_play_goals, goals + assists AS involvements
FROM (
    SELECT club_id, playedMatches AS total_matches_played, goals, coalesce(assists, 0) AS assists,
        coalesce(penalties, 0) AS penalties, player_id
    FROM bronze_top_scorers
)
