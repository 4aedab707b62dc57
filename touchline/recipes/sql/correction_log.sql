SELECT entered_at, correction_id, field_name, new_value FROM corrections
