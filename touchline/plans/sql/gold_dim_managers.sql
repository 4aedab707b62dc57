-- Without manager_sk, whose values are free.
SELECT * EXCLUDE (load_ts, fetched_at, doc_id, outer_no, record_hash, tracked),
    load_ts AS valid_from,
    lead(load_ts) OVER (PARTITION BY manager_id ORDER BY load_ts) AS valid_to,
    valid_to IS NULL AS is_current, coalesce(valid_to, load_ts) AS ingestion_ts,
    'silver_managers' AS source, record_hash
FROM (
    SELECT * FROM (
        SELECT *, (
            club_id, manager_name, date_of_birth, manager_nationality,
            contract_start_date, contract_end_date
        ) AS tracked
        FROM cleaned_managers
        QUALIFY row_number() OVER (
            PARTITION BY manager_id, load_ts ORDER BY fetched_at DESC, doc_id DESC, outer_no DESC
        ) = 1
    )
    QUALIFY tracked IS DISTINCT FROM lag(tracked) OVER (PARTITION BY manager_id ORDER BY load_ts)
)
