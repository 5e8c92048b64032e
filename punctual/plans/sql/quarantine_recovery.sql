WITH rejected AS (
    WITH raw AS (SELECT * EXCLUDE (unnamed_27) FROM bronze_flights),
    {{ cleaned_rows }}
    SELECT * RENAME (bad_columns AS repaired_columns) FROM checked WHERE bad_columns <> ''
),
trimmed AS (
    SELECT COLUMNS(lambda name: NOT regexp_matches(name, '(_delay|cancelled|diverted|fl_date)$')),
           nullif(regexp_replace(
               trim(COLUMNS('(?:_delay|cancelled|diverted|fl_date)$'), ' '),
               '^(n/a|nan|null)$', '', 'i'
           ), '')
    FROM rejected
),
dated AS (
    SELECT *, regexp_extract(
        regexp_replace(fl_date, '^(\d{4})(\d\d)(\d\d)$', '\1-\2-\3'),
        '^(\d{4})[-/](\d\d?)[-/](\d\d?)(?: 00:00:00)?$', ['y', 'm', 'd']
    ) AS parts
    FROM trimmed
),
raw AS (
    SELECT COLUMNS(lambda name: NOT regexp_matches(name, '(_delay|cancelled|diverted|fl_date)$')),
           regexp_replace(
               replace(
                   regexp_replace(COLUMNS('(?:_delay|cancelled|diverted)$'), ' min$', ''), '−', '-'
               ),
               '^([-+]?\d+),(\d\d?)$', '\1.\2'
           ),
           CASE WHEN parts.y <> ''
                THEN concat_ws('-', parts.y, lpad(parts.m, 2, '0'), lpad(parts.d, 2, '0'))
                ELSE fl_date END AS fl_date
    FROM dated
),
{{ cleaned_rows }}
SELECT * FROM silver_flights WHERE false
UNION ALL BY NAME
SELECT * EXCLUDE (parts) FROM accepted
