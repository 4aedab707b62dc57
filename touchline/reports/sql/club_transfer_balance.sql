WITH ends AS (
    SELECT to_club_id AS club_id, from_club_id AS partner, true AS arrived FROM player_transfers
    UNION ALL SELECT from_club_id, to_club_id, false FROM player_transfers
)
SELECT e.club_id, football_club,
    count(*) FILTER (arrived) AS arrivals, count(*) FILTER (NOT arrived) AS departures,
    arrivals - departures AS net, count(DISTINCT partner) AS partners,
    first(partner ORDER BY moves DESC, partner) FILTER (arrived) AS top_supplier_id
FROM (SELECT *, count(*) OVER (PARTITION BY club_id, partner, arrived) AS moves FROM ends) e
LEFT JOIN gold_dim_clubs c ON c.club_id::BIGINT = e.club_id
GROUP BY e.club_id, football_club
