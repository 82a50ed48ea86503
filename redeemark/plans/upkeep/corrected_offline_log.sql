-- The typed shop log once the till feed is merged in.
SELECT * EXCLUDE (outcome) FROM merge_feed_into_log
