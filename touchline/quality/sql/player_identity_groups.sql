WITH RECURSIVE spellings AS (
    SELECT DISTINCT player_id, player_name, date_of_birth FROM cleaned_players
),
reached (player_id, other_id) AS (
    SELECT player_id, player_id FROM spellings
    UNION
    SELECT r.player_id, b.player_id
    FROM reached r
    JOIN spellings a ON a.player_id = r.other_id AND a.player_name <> ''
    JOIN spellings b ON b.player_name = a.player_name AND b.date_of_birth = a.date_of_birth
)
SELECT player_id, min(other_id) AS person_id, count(*) AS person_ids FROM reached GROUP BY ALL
