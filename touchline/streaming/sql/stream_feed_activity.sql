SELECT feed, date_trunc('week', fetched_at AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS week_start,
    count(*) AS documents, count(DISTINCT competition_id) AS competitions,
    sum(entries)::BIGINT AS entries,
    floor(max(epoch_us(load_ts) - epoch_us(fetched_at)) / 1e6)::BIGINT AS max_delay_seconds
FROM (SELECT DISTINCT * FROM delivered_documents)
GROUP BY ALL
