SELECT section, count(*) AS count, replace(section, '-', ' ') AS cleaned
FROM bronze_top_scorers
GROUP BY section
