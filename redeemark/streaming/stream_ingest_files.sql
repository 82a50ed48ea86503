SELECT file_name,
    coalesce(nullif(regexp_extract(file_name, '(?s)^(offline|scoring|online)/.*[.]csv$', 1), ''), 'ignored')
        AS log_kind,
    count(*) AS total_lines,
    count(f) - count(reason) AS accepted_lines,
    count(reason) AS rejected_lines,
    count(*) - count(f) AS skipped_lines
FROM log_lines LEFT JOIN checked_lines USING (file_name, line_no)
GROUP BY file_name
