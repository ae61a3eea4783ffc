-- The non-blank records of every file as lists of unquoted fields; record 0 is the header.
WITH split AS (
    SELECT file_path,
           [line FOR line IN regexp_extract_all(ltrim(file_text, chr(65279)), '("[^"]*"|[^"\r\n])+')
            IF regexp_matches(line, '[^ \t]')] AS records
    FROM extract_files
)
SELECT file_path,
       regexp_extract(file_path, '(user_order_log|user_activity_log|customer_research)(_inc)?\.csv$', 1) AS table_name,
       place - 1 AS record_number,
       [if(field[1] = '"', replace(field[2:-2], '""', '"'), field)
        FOR field IN regexp_extract_all(record || ',', '((?:"[^"]*")+|[^,]*),', 1)] AS fields
FROM (SELECT file_path, unnest(records) AS record, generate_subscripts(records, 1) AS place FROM split)
