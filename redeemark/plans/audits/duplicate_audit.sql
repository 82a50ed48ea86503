WITH inputs AS (SELECT fold, features, count(DISTINCT label) AS labels FROM training_vectors GROUP BY ALL)
SELECT fold,
    (SELECT count(*) FROM coupon_features WHERE fold = f.fold) AS candidate_rows,
    (SELECT count(*) FROM receipt_context_features WHERE fold = f.fold) AS receipt_keys,
    (SELECT count(*) FROM training_set WHERE fold = f.fold) AS training_rows,
    (SELECT count(*) FROM model_input WHERE fold = f.fold) AS model_rows,
    (SELECT count(*) FROM inputs WHERE fold = f.fold) AS distinct_inputs,
    (SELECT count(*) FROM inputs WHERE fold = f.fold AND labels = 2) AS conflicting_inputs
FROM (VALUES (1), (2)) AS f(fold)
