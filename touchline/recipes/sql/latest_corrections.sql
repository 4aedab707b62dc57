SELECT * FROM corrections
QUALIFY row_number() OVER (
    PARTITION BY player_id, club_id, field_name ORDER BY entered_at DESC, correction_id DESC
) = 1
