WITH split AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id, coalesce(text, '') AS text,
        regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words,
        list_filter(string_split(coalesce(text, ''), chr(10)), lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
    FROM documents
), numbered AS (
    SELECT row_no, unnest(words) AS word, unnest(range(len(words))) AS start, len(words) AS total FROM split
), spelled AS (
    SELECT row_no, start, total,
        string_agg(word, ' ') OVER (PARTITION BY row_no ORDER BY start ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) AS passage
    FROM numbered
), windows AS (
    SELECT row_no, start, count(*) OVER (PARTITION BY row_no, passage) AS times FROM spelled WHERE start + 5 <= total
), repeated AS (
    SELECT row_no, count(DISTINCT place) AS covered
    FROM (SELECT row_no, unnest(range(start, start + 5)) AS place FROM windows WHERE times > 1)
    GROUP BY row_no
)
SELECT doc_id, len(words) AS n_words,
    length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(covered, 0) AS n_repeat_words,
    n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed
FROM split LEFT JOIN repeated USING (row_no)
