WITH lines AS (
    SELECT *, ['amt', 'category', 'cc_num', 'city_pop', 'first', 'gender', 'is_fraud', 'last',
        'lat', 'long', 'merchant', 'trans_date_trans_time'] AS required
    FROM (${delivered_lines})
), cells AS (
    SELECT file_name, is_header, name, list_position(header, name) AS place, fields[place] AS field,
        if(regexp_full_match(field, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
            AND isfinite(try_cast(field AS DOUBLE)), try_cast(field AS DOUBLE), NULL) AS number,
        if(name IN ('amt', 'lat', 'long', 'city_pop'), number IS NULL, field IS NULL) AS missing
    FROM (SELECT *, unnest(required) AS name FROM lines)
), columns AS (
    SELECT file_name, name, place, count(*) - 1 AS records,
        count(*) FILTER (missing AND NOT is_header) AS gaps,
        count(*) FILTER (CASE name WHEN 'amt' THEN number <= 0 WHEN 'lat' THEN abs(number) > 90
            WHEN 'long' THEN abs(number) > 180 END) AS warnings
    FROM cells GROUP BY ALL
)
SELECT file_name, max(records) AS record_count,
    coalesce(list(name ORDER BY name) FILTER (place IS NULL), []) AS missing_columns,
    coalesce(list(name ORDER BY name) FILTER (place > 0 AND 2 * gaps > records), [])
        AS sparse_columns,
    max(warnings) FILTER (name = 'amt') AS nonpositive_amounts,
    max(warnings) FILTER (name = 'lat') AS invalid_lats,
    max(warnings) FILTER (name = 'long') AS invalid_longs,
    record_count > 0 AND len(missing_columns) + len(sparse_columns) = 0 AS passed
FROM columns GROUP BY file_name
