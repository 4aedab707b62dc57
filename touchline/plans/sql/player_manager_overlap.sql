WITH shared AS (
    SELECT player_id, manager_id, club_id,
        greatest(valid_from, spell_start) AS starts, least(valid_to, spell_end) AS ends
    FROM dim_players_with_departures
    JOIN manager_spells USING (club_id)
    WHERE ends IS NULL OR starts < ends
),
marked AS (
    SELECT *, starts IS DISTINCT FROM lag(ends) OVER pair AS opens
    FROM shared
    WINDOW pair AS (PARTITION BY player_id, manager_id, club_id ORDER BY starts)
)
SELECT player_id, manager_id, club_id,
    max(starts) FILTER (opens) OVER pair AS together_from, ends AS together_to
FROM marked
WINDOW pair AS (PARTITION BY player_id, manager_id, club_id ORDER BY starts)
QUALIFY lead(opens, 1, true) OVER pair
