WITH described AS (
    SELECT * FROM (
        SELECT 'club_info' AS feed, team.id, fetched_at, doc_id, outer_no, 0 AS inner_no, [
            team.name, team.shortName, team.tla, team.crest, team.venue, team.address, team.website
        ] AS fields
        FROM club_entries
        UNION ALL
        SELECT 'teams', team.id, fetched_at, doc_id, outer_no, 0, [
            team.name, team.shortName, team.tla, team.crest, team.venue, team.address, team.website
        ]
        FROM team_entries
        UNION ALL
        SELECT 'standings', entry.team.id, fetched_at, doc_id, outer_no, inner_no,
            [entry.team.name, entry.team.shortName, entry.team.tla, entry.team.crest]
        FROM standing_entries
    )
    QUALIFY row_number() OVER (
        PARTITION BY feed, id ORDER BY fetched_at DESC, doc_id DESC, outer_no DESC, inner_no DESC
    ) = 1
),
cells AS (
    SELECT feed, id, unnest(fields) AS value, generate_subscripts(fields, 1) AS n FROM described
)
SELECT id AS club_id, other.feed,
    ['name', 'shortName', 'tla', 'crest', 'venue', 'address', 'website'][n] AS field_name,
    master.value AS master_value, other.value AS feed_value
FROM cells master
JOIN cells other USING (id, n)
WHERE master.feed = 'club_info'
    AND lower(trim(master.value, ' ')) IS DISTINCT FROM lower(trim(other.value, ' '))
