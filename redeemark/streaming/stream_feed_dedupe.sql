SELECT DISTINCT * FROM typed_offline_feed
