SELECT load_ts, f.* EXCLUDE (load_ts, fetched_at, freshness), s.manager_id, m.manager_name
FROM (
    SELECT * FROM overall_standings
    QUALIFY row_number() OVER (
        PARTITION BY load_ts, season_id, club_id ORDER BY freshness DESC
    ) = 1
) f
LEFT JOIN manager_spells s ON s.club_id = f.club_id
    AND spell_start <= load_ts AND load_ts < coalesce(spell_end, 'infinity')
LEFT JOIN gold_dim_managers m ON m.manager_id = s.manager_id
    AND valid_from <= load_ts AND load_ts < coalesce(valid_to, 'infinity')
