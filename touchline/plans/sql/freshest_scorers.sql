SELECT season_id, player_id, club_id, competition_id, scorer.playedMatches AS matches,
    scorer.goals AS goals, coalesce(scorer.assists, 0) AS assists,
    coalesce(scorer.penalties, 0) AS penalties
FROM scorer_entries
WHERE season_id IS NOT NULL AND player_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY season_id, player_id ORDER BY fetched_at DESC, doc_id DESC, outer_no DESC
) = 1 AND goals IS NOT NULL
