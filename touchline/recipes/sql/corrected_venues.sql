SELECT club_id::BIGINT AS club_id, venue FROM club_corrections_merge
