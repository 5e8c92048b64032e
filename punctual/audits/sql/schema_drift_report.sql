WITH {{ landing_fields }},
compared AS (
    SELECT file_id, file_name, names, {{ flight_columns }} AS expected
    FROM landing_files LEFT JOIN headers USING (file_id)
),
findings AS (
    SELECT *,
        list_filter(expected, lambda name: NOT list_contains(names, name)) AS missing,
        list_filter(names, lambda name: NOT list_contains(expected, name) AND name <> 'unnamed: 27')
            AS extra,
        list_filter(list_transform(expected, lambda name: list_position(names, name)),
                    lambda place: place IS NOT NULL) AS places
    FROM compared
)
SELECT file_id, file_name, coalesce(len(names), 0)::INT AS column_count,
    list_contains(names, 'unnamed: 27') AS has_junk,
    CASE WHEN names IS NOT NULL THEN coalesce(array_to_string(missing, ','), '') END
        AS missing_columns,
    CASE WHEN names IS NOT NULL THEN coalesce(array_to_string(extra, ','), '') END AS extra_columns,
    CASE WHEN names IS NOT NULL THEN places <> list_sort(places) END AS reordered
FROM findings
