-- Without player_sk, whose values are free.
SELECT player_id, club_id, player_name, position, date_of_birth, player_nationality,
    load_ts AS valid_from,
    lead(load_ts) OVER (PARTITION BY player_id ORDER BY load_ts) AS valid_to,
    valid_to IS NULL AS is_current, coalesce(valid_to, load_ts) AS ingestion_ts,
    'silver_players' AS source, record_hash
FROM (
    SELECT *, (club_id, player_name, position, date_of_birth, player_nationality) AS tracked
    FROM players_per_load
    QUALIFY tracked IS DISTINCT FROM lag(tracked) OVER (PARTITION BY player_id ORDER BY load_ts)
)
