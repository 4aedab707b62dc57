SELECT s.manager_id, manager_name, count(DISTINCT (s.club_id, spell_start)) AS spells,
    count(DISTINCT s.club_id) AS clubs, coalesce(sum(f.games), 0)::BIGINT AS games,
    coalesce(sum(points_gained), 0)::BIGINT AS points,
    sum(points_gained) / sum(f.games) AS points_per_game
FROM manager_spells s
LEFT JOIN club_form f ON f.club_id = s.club_id
    AND spell_start <= load_ts AND load_ts < coalesce(spell_end, 'infinity')
LEFT JOIN gold_dim_managers m ON m.manager_id = s.manager_id AND m.is_current
GROUP BY ALL
