WITH numbered AS MATERIALIZED (
    SELECT *, row_number() OVER () AS row_no, coalesce(valid_to, 'infinity') AS ends
    FROM dim_players_manual_insert
)
SELECT player_id, problem, count(*) AS row_count, min(valid_from) AS first_valid_from
FROM (
    SELECT player_id, valid_from, 'null_key' AS problem FROM numbered WHERE player_id IS NULL
    UNION ALL
    SELECT player_id, valid_from, 'several_current' FROM numbered a
    SEMI JOIN numbered b ON a.player_id = b.player_id AND a.row_no <> b.row_no
        AND a.is_current AND b.is_current
    UNION ALL
    SELECT player_id, valid_from, 'overlap' FROM numbered a
    SEMI JOIN numbered b ON a.player_id = b.player_id AND a.row_no <> b.row_no
        AND greatest(a.valid_from, b.valid_from) < least(a.ends, b.ends)
    UNION ALL
    SELECT player_id, valid_from, 'bad_hash' FROM numbered
    WHERE player_id IS NOT NULL AND record_hash IS DISTINCT FROM sha256(concat_ws(
        '||', player_id, club_id, player_name, position, date_of_birth, player_nationality
    ))
)
GROUP BY ALL
