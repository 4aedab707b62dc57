-- Every squad entry with an id, cleaned and fingerprinted.
SELECT *, sha256(concat_ws(
    '||', player_id, club_id, player_name, position, date_of_birth, player_nationality
)) AS record_hash
FROM (
    SELECT member.id AS player_id, club_id,
        lower(trim(member.name, ' ')) AS player_name,
        replace(lower(trim(member.position, ' ')), '-', ' ') AS position,
        born.date AS date_of_birth,
        lower(trim(member.nationality, ' ')) AS player_nationality,
        load_ts, fetched_at, doc_id, outer_no, inner_no
    FROM squad_entries
    LEFT JOIN parsed_dates born ON born.text = member.dateOfBirth
    WHERE member.id IS NOT NULL
)
