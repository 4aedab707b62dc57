-- One row per squad entry, with its team and its place in the document.
SELECT * EXCLUDE (team), team.id AS club_id, team.name AS club_name,
    unnest(team.squad) AS member, generate_subscripts(team.squad, 1) AS inner_no
FROM (
    SELECT * EXCLUDE (teams), unnest(teams) AS team, generate_subscripts(teams, 1) AS outer_no
    FROM raw_player_details
)
