SELECT doc_id, player_id, club_id,
    regexp_replace(
        regexp_replace(lower(trim(football_club, ' ')), '[[:space:]]+fc$', ''), '[&-]', '', 'g'
    ) AS football_club,
    replace(section, '-', ' ') AS position
FROM bronze_top_scorers
