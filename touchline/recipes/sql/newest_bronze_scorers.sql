SELECT * FROM bronze_top_scorers WHERE load_ts = (FROM newest_load)
