SELECT season_id, max(current_matchday) AS matchday FROM bronze_season_info GROUP BY ALL
