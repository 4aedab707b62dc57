SELECT load_ts, club_id, manager_id FROM bronze_managers_info
