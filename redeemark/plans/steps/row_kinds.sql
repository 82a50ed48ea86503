SELECT *, date IS NOT NULL AS in_purchases, coupon_id IS NOT NULL AS in_receipts,
    in_purchases AND in_receipts AS in_redemptions,
    in_purchases AND date_received IS NOT NULL AS in_dated_purchases,
    in_purchases AND NOT in_receipts AS in_plain_purchases
FROM typed_offline_log
