SELECT club_id, football_club, club_abbreviation, venue, club_website, ingestion_ts AS valid_from,
    lead(ingestion_ts) OVER (PARTITION BY club_id ORDER BY ingestion_ts) AS valid_to,
    valid_to IS NULL AS is_current
FROM (
    SELECT * FROM (
        SELECT *, (football_club, club_abbreviation, venue, club_website) AS tracked
        FROM cleaned_clubs
        WHERE club_id IS NOT NULL
        QUALIFY row_number() OVER (
            PARTITION BY club_id, ingestion_ts ORDER BY fetched_at DESC, doc_id DESC, outer_no DESC
        ) = 1
    )
    QUALIFY tracked IS DISTINCT FROM lag(tracked) OVER (PARTITION BY club_id ORDER BY ingestion_ts)
)
