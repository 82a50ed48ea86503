WITH buyers AS (
    SELECT merchant_id, user_id, count(*) OVER (PARTITION BY merchant_id) AS size
    FROM (SELECT DISTINCT merchant_id, user_id FROM typed_offline_log WHERE date IS NOT NULL)
),
pairs AS (
    SELECT a.merchant_id, b.merchant_id AS similar_merchant_id, count(*) AS shared_buyers,
        count(*) / (a.size + b.size - count(*)) AS jaccard
    FROM buyers AS a JOIN buyers AS b ON a.user_id = b.user_id AND a.merchant_id <> b.merchant_id
    GROUP BY a.merchant_id, b.merchant_id, a.size, b.size
    HAVING count(*) >= 2
)
SELECT merchant_id,
    (row_number() OVER (PARTITION BY merchant_id ORDER BY jaccard DESC, similar_merchant_id))::INT AS rank_no,
    similar_merchant_id, shared_buyers, jaccard
FROM pairs
QUALIFY rank_no <= 5
