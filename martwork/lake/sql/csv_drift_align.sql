-- The records of all dumps, with their columns matched by name.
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
SELECT file_id,
    fields[list_position(header, 'order_id')] AS order_id,
    fields[list_position(header, 'customer')] AS customer,
    fields[list_position(header, 'product')] AS product,
    fields[list_position(header, 'category')] AS category,
    fields[list_position(header, 'amount')] AS amount,
    fields[list_position(header, 'quantity')] AS quantity,
    fields[list_position(header, 'order_date')] AS order_date,
    fields[list_position(header, 'status')] AS status,
    if(list_contains(header, 'is_deleted'), fields[list_position(header, 'is_deleted')], '0')
        AS is_deleted
FROM records
WHERE len(fields) = len(header)
