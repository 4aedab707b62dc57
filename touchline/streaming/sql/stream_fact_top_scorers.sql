-- Without player_sk, whose values are free.
SELECT doc_id, load_ts, s.player_id, s.club_id, scorer.playedMatches AS total_matches_played,
    scorer.goals, coalesce(scorer.assists, 0) AS assists,
    coalesce(scorer.penalties, 0) AS penalties, valid_from AS player_valid_from
FROM scorer_entries s
JOIN gold_dim_players p ON p.player_id = s.player_id AND p.is_current
QUALIFY row_number() OVER (PARTITION BY doc_id, s.player_id ORDER BY outer_no DESC) = 1
