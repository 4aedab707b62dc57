-- Every date text of a player, coach or table that has an accepted shape, with its date.
SELECT text, try(make_date(
    part.y::INT, coalesce(try_cast(part.m AS INT), 1), coalesce(try_cast(part.d AS INT), 1)
)) AS date
FROM (
    SELECT text, regexp_extract(
        trim(text, ' '), '(?s)^(\d{4})(?:-(\d{1,2})(?:-(\d{1,2})(?:[T ].*)?)?)?$', ['y', 'm', 'd']
    ) AS part
    FROM (
        SELECT member.dateOfBirth AS text FROM squad_entries
        UNION SELECT season.startDate FROM raw_standings
        UNION SELECT team.coach.dateOfBirth FROM team_entries
        UNION SELECT team.coach.contract.start FROM team_entries
        UNION SELECT team.coach.contract.until FROM team_entries
    )
)
WHERE part.y NOT IN ('', '0000')
