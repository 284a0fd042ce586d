-- Per dump, how its header and its records depart from the agreed schema.
WITH dumps AS (
    SELECT file_id, regexp_split_to_array(payload, '\r?\n') AS lines
    FROM landed_files
    WHERE source_system = 'store_csv' AND payload <> ''
), lines AS (
    SELECT file_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no FROM dumps
), split AS (
    SELECT *, list_transform(
        regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
        lambda f: nullif(CASE WHEN f LIKE '"%"' THEN replace(f[2:-2], '""', '"') ELSE f END, '')
    ) AS fields
    FROM lines
), records AS (
    SELECT r.file_id, r.fields, h.fields AS header, h.line AS header_line
    FROM split r JOIN split h ON h.file_id = r.file_id AND h.line_no = 1
    WHERE r.line_no > 1 AND r.line <> ''
), named AS (
    SELECT file_id, len(fields) = len(header) AS fits,
        fields[list_position(header, 'order_id')] AS order_id,
        fields[list_position(header, 'quantity')] AS quantity,
        fields[list_position(header, 'amount')] AS amount,
        fields[list_position(header, 'order_date')] AS order_date
    FROM records
), files AS (
    SELECT f.file_id, coalesce(h.fields, []) AS header,
        ['order_id', 'customer', 'product', 'category', 'amount', 'quantity', 'order_date',
            'status'] AS agreed
    FROM landed_files f LEFT JOIN split h ON h.file_id = f.file_id AND h.line_no = 1
    WHERE source_system = 'store_csv'
)
SELECT file_id,
    coalesce(array_to_string(list_filter(agreed, lambda c: c NOT IN header), ','), '')
        AS missing_columns,
    coalesce(array_to_string(list_filter(header, lambda c: c NOT IN agreed), ','), '')
        AS extra_columns,
    count(fits) AS record_count,
    count(*) FILTER (NOT fits) AS malformed_records,
    count(*) FILTER (fits AND NOT regexp_full_match(order_id, '-?[0-9]{1,18}')) AS bad_order_ids,
    count(*) FILTER (fits AND NOT regexp_full_match(quantity, '-?[0-9]{1,18}')) AS bad_quantities,
    count(*) FILTER (fits AND NOT regexp_full_match(amount, '-?[0-9]+(\.[0-9]+)?')) AS bad_amounts,
    count(order_date) FILTER (fits AND (
        regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
        AND try_cast(order_date AS DATE) >= DATE '0001-01-01'
    ) IS NOT TRUE) AS bad_dates
FROM files LEFT JOIN named USING (file_id)
GROUP BY file_id, header, agreed
