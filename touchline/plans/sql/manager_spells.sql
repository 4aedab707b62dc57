SELECT club_id, manager_id, min(load_ts) AS spell_start, spell_end, count(*) AS loads
FROM (
    SELECT *, (
        SELECT min(later.load_ts) FROM club_listings later
        WHERE later.club_id = l.club_id AND later.load_ts > l.load_ts
            AND later.manager_id IS DISTINCT FROM l.manager_id
    ) AS spell_end
    FROM club_listings l
    WHERE manager_id IS NOT NULL
)
GROUP BY ALL
