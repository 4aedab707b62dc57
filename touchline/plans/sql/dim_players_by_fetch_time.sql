SELECT player_id, club_id, player_name, position, date_of_birth, player_nationality,
    fetched_at AS valid_from,
    lead(fetched_at) OVER (PARTITION BY player_id ORDER BY fetched_at) AS valid_to,
    valid_to IS NULL AS is_current
FROM (
    SELECT * FROM (
        SELECT *, (club_id, player_name, position, date_of_birth, player_nationality) AS tracked
        FROM cleaned_players
        QUALIFY row_number() OVER (
            PARTITION BY player_id, fetched_at ORDER BY doc_id DESC, outer_no DESC, inner_no DESC
        ) = 1
    )
    QUALIFY tracked IS DISTINCT FROM lag(tracked) OVER (PARTITION BY player_id ORDER BY fetched_at)
)
