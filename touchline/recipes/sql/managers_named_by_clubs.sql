SELECT club_id, list_sort(list_filter(list(manager_id), lambda id: id IS NOT NULL)) AS manager_ids
FROM club_listings
GROUP BY club_id
