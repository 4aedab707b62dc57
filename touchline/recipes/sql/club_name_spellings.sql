SELECT DISTINCT team.name,
    regexp_replace(lower(trim(team.name, ' ')), '[[:space:]]+fc$', '') AS cleaned
FROM club_entries
