WITH loads AS (
    SELECT load_ts, lag(load_ts) OVER (ORDER BY load_ts) AS previous
    FROM (SELECT DISTINCT load_ts FROM delivered_documents)
),
slots AS (
    SELECT *, unnest(['player_details', 'teams', 'club_info', 'standings', 'scorers']) AS feed
    FROM (
        SELECT *, unnest((SELECT list(DISTINCT competition_id) FROM delivered_documents))
            AS competition_id
        FROM loads
    )
)
SELECT *, coalesce(newest_fetch < max(newest_fetch) OVER (
    PARTITION BY feed, competition_id ORDER BY load_ts
    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
), false) AS stale
FROM (
    SELECT feed, competition_id, load_ts,
        count(DISTINCT doc_id) AS documents,
        count(doc_id) - count(DISTINCT doc_id) AS repeated_rows,
        count(DISTINCT doc_id) FILTER (fetched_at < previous) AS late_documents,
        count(DISTINCT doc_id) FILTER (entries = 0) AS empty_documents,
        max(fetched_at) AS newest_fetch
    FROM slots
    LEFT JOIN delivered_documents USING (feed, competition_id, load_ts)
    GROUP BY ALL
)
