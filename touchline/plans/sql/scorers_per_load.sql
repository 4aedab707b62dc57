SELECT player_id, season_id, club_id, scorer.playedMatches AS total_matches_played,
    scorer.goals AS goals, coalesce(scorer.assists, 0) AS assists,
    coalesce(scorer.penalties, 0) AS penalties, load_ts AS ingestion_ts
FROM scorer_entries
WHERE player_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY player_id, load_ts ORDER BY fetched_at DESC, doc_id DESC, outer_no DESC
) = 1
