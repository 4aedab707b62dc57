-- One row per entry of a scorer list.
SELECT *, season.id AS season_id, scorer.player.id AS player_id, scorer.team.id AS club_id
FROM (
    SELECT * EXCLUDE (scorers),
        unnest(scorers) AS scorer, generate_subscripts(scorers, 1) AS outer_no
    FROM raw_scorers
)
