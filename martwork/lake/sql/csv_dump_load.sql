-- The valid records of the dumps with the agreed header, typed.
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
)
SELECT try_cast(fields[1] AS BIGINT) AS order_id,
    fields[2] AS customer_name,
    fields[3] AS product_name,
    fields[4] AS category,
    try_cast(fields[5] AS DOUBLE) AS amount,
    try_cast(fields[6] AS BIGINT) AS quantity,
    try_cast(fields[7] AS DATE) AS order_date,
    fields[8] AS order_status
FROM records
WHERE header_line = 'order_id,customer,product,category,amount,quantity,order_date,status'
    AND len(fields) = 8
    AND regexp_full_match(fields[1], '[0-9]{1,18}')
    AND regexp_full_match(fields[5], '[0-9]+(\.[0-9]+)?')
    AND regexp_full_match(fields[6], '[0-9]{1,18}')
    AND regexp_full_match(fields[7], '[0-9]{4}-[0-9]{2}-[0-9]{2}')
    AND try_cast(fields[7] AS DATE) >= DATE '0001-01-01'
