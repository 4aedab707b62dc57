WITH fixes AS (
    SELECT club_id::VARCHAR AS id, field_name, new_value FROM corrections
    QUALIFY row_number() OVER (
        PARTITION BY club_id, field_name ORDER BY entered_at DESC, correction_id DESC
    ) = 1
)
SELECT c.* REPLACE (
    if(n.id IS NULL, football_club, n.new_value) AS football_club,
    if(w.id IS NULL, club_website, w.new_value) AS club_website,
    if(v.id IS NULL, venue, v.new_value) AS venue,
    if(
        coalesce(n.id, w.id, v.id) IS NULL,
        updated_at,
        (SELECT max(load_ts) + INTERVAL 24 HOURS FROM raw_club_info)
    ) AS updated_at
)
FROM gold_dim_clubs c
LEFT JOIN fixes n ON n.id = club_id AND n.field_name = 'football_club'
LEFT JOIN fixes w ON w.id = club_id AND w.field_name = 'club_website'
LEFT JOIN fixes v ON v.id = club_id AND v.field_name = 'venue'
