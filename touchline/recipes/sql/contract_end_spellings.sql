SELECT contract_end_date, count(*) AS count, date AS parsed
FROM bronze_managers_info
LEFT JOIN parsed_dates ON text = contract_end_date
GROUP BY ALL
