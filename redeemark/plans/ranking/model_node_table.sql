WITH lines AS (
    SELECT tree_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS line_no
    FROM (SELECT tree_id, string_split(dump_text, chr(10)) AS parts FROM model_trees)
),
matched AS (
    SELECT *,
        regexp_extract(
            line, '^\t*(\d{1,9}):\[(\w+)<(-?\d+(?:\.\d+)?)\] yes=(\d{1,9}),no=(\d{1,9}),missing=(\d{1,9})$',
            ['id', 'feature', 'threshold', 'yes_id', 'no_id', 'missing_id']
        ) AS split,
        regexp_extract(line, '^\t*(\d{1,9}):leaf=(-?\d+(?:\.\d+)?)$', ['id', 'amount']) AS leaf
    FROM lines
)
SELECT tree_id,
    try_cast(split.id || leaf.id AS INT) AS node_id,
    (length(line) - length(ltrim(line, chr(9))))::INT AS depth,
    nullif(split.feature, '') AS feature,
    try_cast(split.threshold AS DOUBLE) AS threshold,
    try_cast(split.yes_id AS INT) AS yes_id,
    try_cast(split.no_id AS INT) AS no_id,
    try_cast(split.missing_id AS INT) AS missing_id,
    try_cast(leaf.amount AS DOUBLE) AS leaf_value
FROM matched
WHERE node_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY tree_id, node_id ORDER BY line_no) = 1
