-- Every club entry with a running competition, cleaned.
SELECT team.id AS club_id,
    lower(trim(team.shortName, ' ')) AS football_club,
    trim(team.tla, ' ') AS club_abbreviation,
    trim(team.crest, ' ') AS club_logo,
    lower(trim(team.address, ' ')) AS club_address,
    trim(team.website, ' ') AS club_website,
    team.founded AS founded,
    regexp_replace(lower(trim(team.venue, ' ')), '[''-]', '', 'g') AS venue,
    load_ts AS ingestion_ts,
    'football-data.org' AS data_source,
    team, fetched_at, doc_id, outer_no
FROM club_entries
WHERE len(team.runningCompetitions) > 0
