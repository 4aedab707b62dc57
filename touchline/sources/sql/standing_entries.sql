-- One row per league table entry, whatever its group.
SELECT * EXCLUDE (standing), standing.type AS type,
    unnest(standing."table") AS entry, generate_subscripts(standing."table", 1) AS inner_no
FROM (
    SELECT * EXCLUDE (standings),
        unnest(standings) AS standing, generate_subscripts(standings, 1) AS outer_no
    FROM raw_standings
)
