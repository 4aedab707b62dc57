SELECT football_club, f.* FROM corrections f JOIN gold_dim_clubs c ON c.club_id::BIGINT = f.club_id
