SELECT player_id, valid_from AS moved_at, lag(club_id) OVER career AS from_club_id,
    club_id AS to_club_id,
    (valid_from AT TIME ZONE 'UTC')::DATE - (lag(valid_from) OVER career AT TIME ZONE 'UTC')::DATE
        AS days_at_old_club,
    valid_from > min(valid_from) OVER (PARTITION BY player_id, club_id) AS is_return
FROM (
    SELECT * FROM gold_dim_players
    WHERE club_id IS NOT NULL
    QUALIFY club_id IS DISTINCT FROM lag(club_id) OVER (PARTITION BY player_id ORDER BY valid_from)
)
WINDOW career AS (PARTITION BY player_id ORDER BY valid_from)
QUALIFY from_club_id IS NOT NULL
