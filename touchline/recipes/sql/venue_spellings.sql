SELECT DISTINCT team.venue,
    regexp_replace(lower(trim(team.venue, ' ')), '[''-]', '', 'g') AS cleaned
FROM club_entries
