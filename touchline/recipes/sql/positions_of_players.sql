SELECT player_id, list_sort(list_distinct(list(position))) AS positions
FROM players_per_load
GROUP BY ALL
