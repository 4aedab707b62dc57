SELECT entry_id, record_hash, sha256(hashed_text) AS right_hash
FROM manual_players
JOIN manual_entry_texts USING (entry_id)
