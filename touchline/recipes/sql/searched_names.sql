SELECT lower(trim(player_name, ' ')) AS name, count(*) AS count FROM player_lookups GROUP BY ALL
