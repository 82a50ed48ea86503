-- Every data line of a finished export with its fields, missing ones as null, and the reason if it is rejected.
WITH taken AS (
    SELECT *, split_part(file_name, '/', 1) AS log_kind, regexp_replace(line_text, '\r\z', '') AS body
    FROM log_lines
    WHERE regexp_matches(file_name, '^(offline|scoring|online)/') AND ends_with(file_name, '.csv')
),
fielded AS (
    SELECT *, [nullif(nullif(field, ''), 'null') FOR field IN string_split(body, ',')] AS f
    FROM taken
    WHERE body <> '' AND NOT (line_no = 1 AND regexp_matches(body, '^[uU][sS][eE][rR]_[iI][dD]'))
),
grouped AS (
    SELECT *,
        if(log_kind = 'online', f[1:2], f[1:3]) AS ids,
        if(log_kind = 'online', f[3], f[5]) AS number,
        f[6:7] AS day_texts
    FROM fielded
)
SELECT file_name, line_no, line_text, log_kind, f,
    CASE
        WHEN len(f) <> if(log_kind = 'scoring', 6, 7) THEN 'field_count'
        WHEN f[1] IS NULL OR f[2] IS NULL OR (log_kind = 'scoring' AND f[3] IS NULL)
            OR len([id FOR id IN ids IF NOT regexp_full_match(id, '[0-9]{1,18}')]) > 0 THEN 'bad_id'
        WHEN NOT regexp_full_match(number, '-?[0-9]{1,9}') THEN 'bad_number'
        WHEN (log_kind = 'scoring' AND f[6] IS NULL) OR len([
            d FOR d IN day_texts
            IF d IS NOT NULL AND (NOT regexp_full_match(d, '(19|20)[0-9]{6}') OR try_strptime(d, '%Y%m%d') IS NULL)
        ]) > 0 THEN 'bad_date'
    END AS reason
FROM grouped
