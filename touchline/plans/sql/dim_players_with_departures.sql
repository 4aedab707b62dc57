WITH roll_calls AS (SELECT DISTINCT club_id, load_ts FROM squad_entries),
listings AS (
    SELECT *, (club_id, player_name, position, date_of_birth, player_nationality) AS tracked,
        lead(load_ts) OVER (PARTITION BY player_id ORDER BY load_ts) AS next_listing
    FROM players_per_load
),
followed AS (
    SELECT *, (
        SELECT min(r.load_ts) FROM roll_calls r
        WHERE r.club_id = l.club_id AND r.load_ts > l.load_ts
            AND (next_listing IS NULL OR r.load_ts < next_listing)
    ) AS departed_at
    FROM listings l
),
marked AS (
    SELECT *, tracked IS DISTINCT FROM lag(tracked) OVER career
        OR lag(departed_at) OVER career IS NOT NULL AS opens
    FROM followed
    WINDOW career AS (PARTITION BY player_id ORDER BY load_ts)
)
SELECT player_id, club_id, player_name, position, date_of_birth, player_nationality,
    max(load_ts) FILTER (opens) OVER career AS valid_from,
    coalesce(departed_at, next_listing) AS valid_to,
    valid_to IS NULL AS is_current,
    CASE WHEN departed_at IS NOT NULL THEN 'departed' WHEN NOT is_current THEN 'changed' END
        AS close_reason
FROM marked
WINDOW career AS (PARTITION BY player_id ORDER BY load_ts)
QUALIFY lead(opens, 1, true) OVER career
