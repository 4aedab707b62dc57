SELECT * EXCLUDE (team, fetched_at, doc_id, outer_no)
FROM cleaned_clubs
QUALIFY row_number() OVER (
    PARTITION BY ingestion_ts, team.id, team.name, team.shortName, team.tla, team.crest,
        team.address, team.website, team.founded, team.clubColors, team.venue
) = 1
