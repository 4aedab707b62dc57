SELECT doc_id, outer_no::INT AS group_no, inner_no::INT AS entry_no, team.id AS club_id,
    unnest(list_distinct([
        if(len(list_filter(
            [team.id, playedGames, won, draw, lost, points, goalsFor, goalsAgainst, goalDifference],
            lambda value: value IS NULL
        )) > 0, 'missing', NULL),
        if(least(playedGames, won, draw, lost, points, goalsFor, goalsAgainst) < 0,
            'negative', NULL),
        if(won::HUGEINT + draw + lost <> playedGames, 'games', NULL),
        if(3 * won::HUGEINT + draw <> points, 'points', NULL),
        if(goalsFor::HUGEINT - goalsAgainst <> goalDifference, 'goal_difference', NULL),
        if(team.id IS NOT NULL AND first_no < inner_no, 'repeated_club', NULL)
    ])) AS rule
FROM (
    SELECT DISTINCT doc_id, outer_no, inner_no, entry.*,
        min(inner_no) OVER (PARTITION BY doc_id, outer_no, entry.team.id) AS first_no
    FROM standing_entries
)
