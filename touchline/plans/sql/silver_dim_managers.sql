SELECT * EXCLUDE (load_ts, fetched_at, doc_id, outer_no, record_hash),
    load_ts AS valid_from, NULL::TIMESTAMPTZ AS valid_to, true AS is_current,
    load_ts AS ingestion_ts, 'football-data.org' AS source, record_hash
FROM cleaned_managers
QUALIFY row_number() OVER (
    PARTITION BY manager_id ORDER BY load_ts DESC, fetched_at DESC, doc_id DESC, outer_no DESC
) = 1
