SELECT * EXCLUDE (doc_id, load_ts), load_ts AS ingestion_ts, 'football-data.org' AS source
FROM bronze_season_info
