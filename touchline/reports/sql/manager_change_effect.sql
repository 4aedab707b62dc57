SELECT club_id, spell_start AS changed_at, lag(manager_id) OVER club AS old_manager_id,
    manager_id AS new_manager_id, lag(games) OVER club AS games_before, games AS games_after,
    pace - lag(pace) OVER club AS points_per_game_gained
FROM (
    SELECT s.club_id, manager_id, spell_start, coalesce(sum(f.games), 0)::BIGINT AS games,
        sum(points_gained) / sum(f.games) AS pace
    FROM manager_spells s
    LEFT JOIN club_form f ON f.club_id = s.club_id
        AND spell_start <= load_ts AND load_ts < coalesce(spell_end, 'infinity')
    GROUP BY ALL
)
WINDOW club AS (PARTITION BY club_id ORDER BY spell_start)
QUALIFY old_manager_id <> new_manager_id
