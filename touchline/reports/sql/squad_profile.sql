WITH members AS (
    SELECT *, ((load_ts AT TIME ZONE 'UTC')::DATE - date_of_birth) / 365.25 AS age
    FROM (
        SELECT load_ts, lag(load_ts) OVER (ORDER BY load_ts) AS previous
        FROM (SELECT DISTINCT load_ts FROM raw_player_details)
    )
    JOIN dim_players_with_departures
        ON valid_from <= load_ts AND load_ts < coalesce(valid_to, 'infinity')
    WHERE club_id IS NOT NULL
)
SELECT m.load_ts, m.club_id, count(*) AS players,
    count(*) FILTER (m.position = 'goalkeeper') AS goalkeepers,
    count(DISTINCT m.player_nationality) AS nationalities,
    count(*) - count(earlier.player_id) AS newcomers,
    avg(m.age) AS mean_age, median(m.age) AS median_age
FROM members m
LEFT JOIN members earlier ON earlier.load_ts = m.previous
    AND earlier.club_id = m.club_id AND earlier.player_id = m.player_id
GROUP BY ALL
