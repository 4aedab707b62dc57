WITH documents AS (
    SELECT 'player' AS entity, load_ts, doc_id FROM raw_player_details
    UNION ALL SELECT 'manager', load_ts, doc_id FROM raw_teams
    UNION ALL SELECT 'scorer', load_ts, doc_id FROM raw_scorers
),
keyed AS (
    SELECT 'player' AS entity, load_ts, doc_id, player_id AS key FROM bronze_players_details
    UNION ALL SELECT 'manager', load_ts, doc_id, manager_id FROM bronze_managers_info
    UNION ALL SELECT 'scorer', load_ts, doc_id, player_id FROM bronze_top_scorers
)
SELECT entity, load_ts,
    count(*) FILTER (kind = 'document') AS documents,
    count(*) FILTER (kind = 'empty') AS empty_documents,
    count(*) FILTER (kind = 'entry') AS entries,
    count(*) FILTER (kind = 'entry' AND key IS NULL) AS null_keys,
    count(key) - count(DISTINCT key) AS duplicates,
    count(DISTINCT key) AS kept
FROM (
    SELECT entity, load_ts, key, 'entry' AS kind FROM keyed
    UNION ALL SELECT entity, load_ts, NULL, 'document' FROM documents
    UNION ALL SELECT entity, load_ts, NULL, 'empty'
    FROM documents ANTI JOIN keyed USING (entity, doc_id)
)
GROUP BY ALL
