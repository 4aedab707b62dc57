-- One row per club of a master data document.
SELECT * EXCLUDE (teams), unnest(teams) AS team, generate_subscripts(teams, 1) AS outer_no
FROM raw_club_info
