WITH earlier AS (SELECT * EXCLUDE (fold) FROM user_features WHERE fold = 2),
later AS (SELECT * EXCLUDE (fold) FROM user_features WHERE fold = 3)
SELECT user_id, if(user_id IN (SELECT user_id FROM earlier), 'update', 'insert') AS change_kind, * EXCLUDE (user_id)
FROM (SELECT * FROM later EXCEPT SELECT * FROM earlier)
UNION ALL BY NAME
SELECT user_id, 'delete' AS change_kind FROM earlier ANTI JOIN later USING (user_id)
