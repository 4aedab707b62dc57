SELECT lookup_id, as_of, (FROM newest_load) AS answered_from FROM player_lookups
