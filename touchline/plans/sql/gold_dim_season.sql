SELECT *, nullif((SELECT max(load_ts) FROM raw_teams), created_at) AS updated_at
FROM (
    SELECT s.* EXCLUDE (doc_id, load_ts), 'football-data.org' AS source,
        min(load_ts) OVER (PARTITION BY season_id) AS created_at
    FROM bronze_season_info s
    JOIN (SELECT DISTINCT doc_id, fetched_at FROM raw_teams) USING (doc_id)
    WHERE season_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY season_id ORDER BY load_ts DESC, fetched_at DESC, doc_id DESC
    ) = 1
)
