WITH best AS (
    SELECT f.club_id, f.player_id, player_name, goals
    FROM gold_fact_top_scorers f
    JOIN gold_dim_players p ON p.player_id = f.player_id AND p.valid_from = f.player_valid_from
    WHERE goals IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY f.club_id ORDER BY goals DESC, f.player_id, valid_from DESC) = 1
)
SELECT id AS club_id, football_club,
    (SELECT count(*) FROM gold_dim_players WHERE is_current AND club_id = id) AS players,
    (SELECT count(*) FROM gold_dim_managers WHERE is_current AND club_id = id) AS managers,
    (SELECT count(*) FROM gold_fact_league_standing WHERE club_id = id) AS standing_rows,
    (SELECT max(points) FROM gold_fact_league_standing WHERE club_id = id) AS best_points,
    (SELECT count(DISTINCT player_id) FROM gold_fact_top_scorers WHERE club_id = id) AS scorers,
    best.player_id AS top_player_id, best.player_name AS top_player_name, best.goals AS top_goals
FROM (SELECT club_id::BIGINT AS id, football_club FROM gold_dim_clubs)
LEFT JOIN best ON best.club_id = id
