SELECT doc_id, player_id, goals, coalesce(assists, 0) AS assists,
    coalesce(penalties, 0) AS penalties
FROM bronze_top_scorers
