-- Each club's manager, possibly none, at every load that lists the club.
SELECT team.id AS club_id, load_ts, team.coach.id AS manager_id
FROM team_entries
WHERE team.id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY team.id, load_ts ORDER BY fetched_at DESC, doc_id DESC, outer_no DESC
) = 1
