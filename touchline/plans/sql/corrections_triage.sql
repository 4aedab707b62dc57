SELECT correction_id, entity, record_id, field_name,
    CASE
        WHEN entity IS NULL THEN 'not_correctable'
        WHEN record_id IS NULL THEN 'no_record'
        WHEN entity = 'player' AND record_id NOT IN (SELECT player_id FROM gold_dim_players)
            OR entity = 'club' AND record_id NOT IN (SELECT club_id::BIGINT FROM gold_dim_clubs)
            THEN 'unknown_record'
        WHEN row_number() OVER (
            PARTITION BY record_id, field_name ORDER BY entered_at DESC, correction_id DESC
        ) > 1 THEN 'superseded'
        ELSE 'applied'
    END AS outcome
FROM (
    SELECT *,
        CASE
            WHEN field_name IN ('player_name', 'position', 'player_nationality') THEN 'player'
            WHEN field_name IN ('venue', 'football_club', 'club_website') THEN 'club'
        END AS entity,
        CASE entity WHEN 'player' THEN player_id WHEN 'club' THEN club_id END AS record_id
    FROM corrections
)
