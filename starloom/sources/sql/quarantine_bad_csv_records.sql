SELECT DISTINCT file_path, record_number, 'field_count' AS reason, NULL::varchar AS column_name, NULL::varchar AS value
FROM csv_cells
WHERE NOT complete
UNION ALL
SELECT file_path, record_number, 'mistyped', arg_min(column_name, place), arg_min(value, place)
FROM csv_cells
WHERE complete AND mistyped
GROUP BY file_path, record_number
