SELECT club_id::VARCHAR AS club_id, football_club, club_abbreviation, club_logo, club_address,
    club_website, try_cast(founded AS INT) AS founded, venue, data_source,
    min(ingestion_ts) OVER (PARTITION BY club_id) AS created_at, ingestion_ts AS updated_at
FROM cleaned_clubs
WHERE club_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY club_id ORDER BY ingestion_ts DESC, fetched_at DESC, doc_id DESC, outer_no DESC
) = 1
