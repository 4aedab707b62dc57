WITH years AS (
    SELECT entry.team.id AS club_id, year(date)::INT AS year,
        list(DISTINCT competition_id) AS competitions
    FROM standing_entries
    JOIN parsed_dates ON text = season.startDate AND date IS NOT NULL
    WHERE type = 'TOTAL' AND season.id IS NOT NULL
    GROUP BY ALL
)
SELECT club_id, competition_id, year, if(competition_id IN now, 'joined', 'left') AS move
FROM (
    SELECT b.club_id, b.year, a.competitions AS earlier, b.competitions AS now,
        unnest(list_distinct(a.competitions || b.competitions)) AS competition_id
    FROM years a
    JOIN years b ON b.club_id = a.club_id AND b.year = a.year + 1
)
WHERE (competition_id IN earlier) <> (competition_id IN now)
