-- The rows of all five feeds, with the length of their outer list.
SELECT feed, doc_id, load_ts, fetched_at, competition_id, coalesce(entries, 0) AS entries
FROM (
    SELECT 'player_details' AS feed, COLUMNS('_id|_ts|_at'), len(teams) AS entries
    FROM raw_player_details
    UNION ALL SELECT 'teams', COLUMNS('_id|_ts|_at'), len(teams) FROM raw_teams
    UNION ALL SELECT 'club_info', COLUMNS('_id|_ts|_at'), len(teams) FROM raw_club_info
    UNION ALL SELECT 'standings', COLUMNS('_id|_ts|_at'), len(standings) FROM raw_standings
    UNION ALL SELECT 'scorers', COLUMNS('_id|_ts|_at'), len(scorers) FROM raw_scorers
)
