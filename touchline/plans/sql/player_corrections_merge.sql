-- Without player_sk, whose values are free.
WITH fixes AS (
    SELECT player_id, field_name, new_value FROM corrections
    QUALIFY row_number() OVER (
        PARTITION BY player_id, field_name ORDER BY entered_at DESC, correction_id DESC
    ) = 1
),
corrected AS (
    SELECT p.player_id, club_id,
        if(n.player_id IS NULL, player_name, n.new_value) AS new_name,
        if(o.player_id IS NULL, position, o.new_value) AS new_position,
        date_of_birth,
        if(c.player_id IS NULL, player_nationality, c.new_value) AS new_nationality,
        (SELECT max(load_ts) + INTERVAL 24 HOURS FROM raw_player_details) AS merged_at
    FROM gold_dim_players p
    LEFT JOIN fixes n ON n.player_id = p.player_id AND n.field_name = 'player_name'
    LEFT JOIN fixes o ON o.player_id = p.player_id AND o.field_name = 'position'
    LEFT JOIN fixes c ON c.player_id = p.player_id AND c.field_name = 'player_nationality'
    WHERE is_current AND (new_name, new_position, new_nationality)
        IS DISTINCT FROM (player_name, position, player_nationality)
)
SELECT p.* REPLACE (
    coalesce(valid_to, merged_at) AS valid_to,
    is_current AND merged_at IS NULL AS is_current,
    coalesce(valid_to, merged_at, valid_from) AS ingestion_ts
)
FROM gold_dim_players p
LEFT JOIN corrected c ON c.player_id = p.player_id
UNION ALL
SELECT *, NULL, true, merged_at, 'silver_players', sha256(concat_ws(
    '||', player_id, club_id, new_name, new_position, date_of_birth, new_nationality
))
FROM corrected
