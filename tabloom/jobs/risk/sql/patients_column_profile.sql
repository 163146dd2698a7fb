-- Type, filled, missing and blank counts of every patient column.
WITH described AS (
    SELECT column_name, row_number() OVER ()::INT AS column_no,
        CASE column_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int' ELSE lower(column_type) END AS data_type
    FROM (DESCRIBE patients)
), cells AS (
    UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM patients) ON COLUMNS(*) INTO NAME column_name VALUE cell
)
SELECT column_name, column_no, data_type, data_type <> 'string' AS is_numeric, total_rows,
    count(cell) FILTER (data_type = 'string' OR cell NOT IN ('nan', '-nan')) AS filled,
    total_rows - filled AS missing, count(*) FILTER (cell IN ('', ' ')) AS blanks
FROM described LEFT JOIN cells USING (column_name), (SELECT count(*) AS total_rows FROM patients)
GROUP BY column_name, column_no, data_type, total_rows
