SELECT * FROM corrections WHERE field_name = 'venue'
