-- One row per team of a teams document.
SELECT * EXCLUDE (teams), unnest(teams) AS team, generate_subscripts(teams, 1) AS outer_no
FROM raw_teams
