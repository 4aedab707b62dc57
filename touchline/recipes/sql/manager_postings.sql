-- Each manager's club and contract before the newest load, and within it.
SELECT manager_id, club_id, contract_end_date, load_ts = (FROM newest_load) AS arriving
FROM cleaned_managers
QUALIFY row_number() OVER (
    PARTITION BY manager_id, load_ts = (FROM newest_load)
    ORDER BY load_ts DESC, fetched_at DESC, doc_id DESC, outer_no DESC
) = 1
