WITH checked AS (
    SELECT fold, user_id, coupon_id,
        user_id NOT IN (SELECT user_id FROM history_rows WHERE fold = c.fold) AS new_user,
        merchant_id NOT IN (SELECT merchant_id FROM history_rows WHERE fold = c.fold) AS new_merchant,
        user_id NOT IN (SELECT user_id FROM history_rows WHERE fold = c.fold AND merchant_id = c.merchant_id)
            AS new_pair,
        NOT EXISTS (SELECT 1 FROM history_rows WHERE fold = c.fold AND coupon_id = c.coupon_id) AS new_coupon
    FROM candidate_rows AS c
)
SELECT fold, count(user_id) AS candidates,
    count(*) FILTER (new_user) AS unseen_user,
    count(*) FILTER (new_merchant) AS unseen_merchant,
    count(*) FILTER (new_pair) AS unseen_pair,
    count(coupon_id) FILTER (new_coupon) AS unseen_coupon,
    count(*) FILTER (new_user AND new_merchant) AS unseen_both
FROM fold_windows LEFT JOIN checked USING (fold)
GROUP BY fold
