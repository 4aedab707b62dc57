SELECT *, 'stewards' AS source FROM corrections
