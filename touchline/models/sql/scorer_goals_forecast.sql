-- The examples, without predicted_goals.
WITH reports AS (
    SELECT season_id, player_id, season.currentMatchday AS matchday, scorer.goals AS goals,
        season.winner IS NOT NULL AS finished, (fetched_at, doc_id, outer_no) AS freshness
    FROM scorer_entries
    WHERE goals IS NOT NULL AND matchday > 0
)
SELECT season_id, player_id, r.matchday, r.goals,
    closing.matchday AS final_matchday, closing.goals AS final_goals,
    season_id % 4 = 0 AS held_out
FROM reports r
JOIN (
    SELECT * FROM reports WHERE finished
    QUALIFY row_number() OVER (PARTITION BY season_id, player_id ORDER BY freshness DESC) = 1
) closing USING (season_id, player_id)
WHERE NOT r.finished AND r.matchday < closing.matchday
QUALIFY row_number() OVER (
    PARTITION BY season_id, player_id, r.matchday ORDER BY r.freshness DESC
) = 1
