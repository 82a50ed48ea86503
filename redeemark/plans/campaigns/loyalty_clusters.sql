WITH RECURSIVE links AS (
    SELECT user_id, merchant_id FROM typed_offline_log WHERE coupon_id IS NOT NULL
    GROUP BY ALL HAVING count(DISTINCT date) >= 2
),
neighbours AS (SELECT DISTINCT a.merchant_id, b.merchant_id AS next_id FROM links AS a JOIN links AS b USING (user_id)),
reached(merchant_id, start_id) AS (
    SELECT merchant_id, merchant_id FROM links
    UNION
    SELECT next_id, start_id FROM reached JOIN neighbours USING (merchant_id) WHERE start_id < next_id
),
members AS (
    SELECT DISTINCT unnest(['user', 'merchant']) AS member_kind, unnest([user_id, merchant_id]) AS member_id, cluster_id
    FROM links JOIN (SELECT merchant_id, min(start_id) AS cluster_id FROM reached GROUP BY ALL) USING (merchant_id)
)
SELECT *,
    count(*) FILTER (member_kind = 'user') OVER (PARTITION BY cluster_id) AS cluster_users,
    count(*) FILTER (member_kind = 'merchant') OVER (PARTITION BY cluster_id) AS cluster_merchants
FROM members
