"""DuckDB SQL equivalents of the ``undeclared`` plans."""

FILE_COLUMN_TYPES = """
    WITH split AS (
        SELECT *, list_transform(
            regexp_extract_all(',' || line_text, ',(?:"(?:[^"]|"")*"|[^,]*)'),
            lambda field: if(field[2] = '"', replace(field[3:-2], '""', '"'), field[2:])
        ) AS fields
        FROM swing_lines
    ),
    headers AS (SELECT file_id, line_text AS header, fields AS names FROM split WHERE line_no = 1),
    cells AS (
        SELECT file_id, generate_subscripts(fields, 1) AS column_no, unnest(fields) AS field
        FROM split JOIN headers USING (file_id) WHERE line_text NOT IN ('', header) AND len(fields) = len(names)
    ),
    counts AS (
        SELECT file_id, column_no, column_name,
            count(*) FILTER (field NOT IN ('', 'NA', 'N/A', 'NaN', 'null')) AS n_values,
            count(field) - n_values AS n_missing,
            count(*) FILTER (
                regexp_full_match(field, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
                AND isfinite(try_cast(field AS DOUBLE))
            ) AS n_numbers,
            count(try_cast(field AS BIGINT)) FILTER (regexp_full_match(field, '[+-]?[0-9]+')) AS n_integers
        FROM (SELECT file_id, generate_subscripts(names, 1) AS column_no, unnest(names) AS column_name FROM headers)
        LEFT JOIN cells USING (file_id, column_no) GROUP BY file_id, column_no, column_name
    ),
    widths AS (
        SELECT *, CASE n_values WHEN 0 THEN NULL WHEN n_integers THEN 1 WHEN n_numbers THEN 2 ELSE 3 END AS width,
            ['bigint', 'double', 'string'] AS kinds
        FROM counts
    )
    SELECT file_id, column_no::INT AS column_no, column_name, n_values, n_missing, n_numbers, kinds[width] AS file_type,
        kinds[coalesce(max(width) OVER (PARTITION BY column_name), 2)] AS merged_type
    FROM widths
"""
