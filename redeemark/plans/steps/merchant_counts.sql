SELECT fold, merchant_id, total_sales, sales_use_coupon, total_coupon FROM merchant_features
