WITH cells AS (
    SELECT *, count(value) OVER (PARTITION BY load_ts, column_name, value) AS frequency
    FROM (
        SELECT load_ts,
            unnest([
                'player_id', 'player_name', 'position', 'date_of_birth', 'nationality',
                'club_id', 'club_name'
            ]) AS column_name,
            unnest([
                player_id::VARCHAR, player_name, position, date_of_birth, nationality,
                club_id::VARCHAR, club_name
            ]) AS value
        FROM bronze_players_details
    )
)
SELECT load_ts, column_name, count(*) AS row_count, count(*) - count(value) AS null_count,
    count(*) FILTER (trim(value, ' ') = '') AS blank_count,
    count(DISTINCT value) AS distinct_count, max(length(value)) AS max_length,
    first(value ORDER BY frequency DESC, value) AS top_value,
    nullif(max(frequency), 0) AS top_count
FROM cells
GROUP BY ALL
