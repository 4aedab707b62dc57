SELECT season_id, player_id, goals,
    goals - greatest(0, max(goals) OVER (
        PARTITION BY season_id, player_id ORDER BY fetched_at, doc_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )) AS new_goals,
    club_id, doc_id, fetched_at
FROM (
    SELECT *, scorer.goals AS goals FROM scorer_entries
    WHERE season_id IS NOT NULL AND player_id IS NOT NULL AND goals IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY doc_id, player_id ORDER BY outer_no DESC) = 1
)
QUALIFY new_goals > 0
