-- Each well-formed line of the delivered files as a list of fields, beside its file's header.
WITH split AS (
    SELECT line_id, file_name,
        (length(line_text) - length(replace(line_text, '"', ''))) % 2 = 0 AS closed,
        list_transform(
            regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
            lambda f: nullif(if(f LIKE '"%"', replace(f[2:-2], '""', '"'), f), '')
        ) AS fields
    FROM transaction_files
), headers AS (
    SELECT file_name, min(line_id) AS header_id, arg_min(fields, line_id) AS header
    FROM split GROUP BY file_name
)
SELECT line_id, file_name, header, fields, line_id = header_id AS is_header
FROM split JOIN headers USING (file_name)
WHERE line_id = header_id OR (closed AND len(fields) = len(header))
