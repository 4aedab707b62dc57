SELECT doc_id, outer_no::INT AS entry_no, player_id,
    unnest(list_distinct([
        if(list_count([player_id, club_id, playedMatches, goals]) < 4, 'missing', NULL),
        if(least(playedMatches, goals, assists, penalties) < 0, 'negative', NULL),
        if(penalties > goals, 'more_penalties_than_goals', NULL),
        if(goals > 0 AND playedMatches = 0, 'goals_without_matches', NULL),
        if(player_id IS NOT NULL AND first_no < outer_no, 'repeated_player', NULL)
    ])) AS rule
FROM (
    SELECT DISTINCT doc_id, outer_no, player_id, club_id, scorer.*,
        min(outer_no) OVER (PARTITION BY doc_id, player_id) AS first_no
    FROM scorer_entries
)
