WITH pairs AS (
    SELECT s.doc_id AS scorers_doc_id, competition_id, t.doc_id AS standings_doc_id,
        abs(epoch_us(s.fetched_at) - epoch_us(t.fetched_at)) AS gap
    FROM raw_scorers s
    JOIN raw_standings t USING (competition_id)
    WHERE gap <= 3600000000
    QUALIFY row_number() OVER (PARTITION BY s.doc_id ORDER BY gap, t.doc_id DESC) = 1
),
listed AS (
    SELECT doc_id AS scorers_doc_id, club_id, sum(coalesce(goals, 0))::BIGINT AS listed_goals
    FROM (SELECT DISTINCT doc_id, outer_no, club_id, scorer.goals FROM scorer_entries)
    WHERE club_id IS NOT NULL
    GROUP BY ALL
),
tabled AS (
    SELECT doc_id AS standings_doc_id, entry.team.id AS club_id, entry.goalsFor AS table_goals
    FROM standing_entries
    WHERE type = 'TOTAL'
    QUALIFY row_number() OVER (
        PARTITION BY doc_id, club_id ORDER BY outer_no DESC, inner_no DESC
    ) = 1
)
SELECT scorers_doc_id, club_id, competition_id, standings_doc_id, listed_goals, table_goals
FROM pairs
JOIN listed USING (scorers_doc_id)
LEFT JOIN tabled USING (standings_doc_id, club_id)
