SELECT fold, merchant_id, merchant_coupon_transfer_rate, coupon_rate FROM merchant_features
