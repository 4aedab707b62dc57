-- The examples, without risk.
SELECT club_id, load_ts, manager_id,
    CASE WHEN lead(load_ts) OVER club IS NOT NULL
        THEN manager_id IS DISTINCT FROM lead(manager_id) OVER club
    END AS changed,
    club_id % 4 = 0 AS held_out
FROM club_listings
WINDOW club AS (PARTITION BY club_id ORDER BY load_ts)
QUALIFY manager_id IS NOT NULL
