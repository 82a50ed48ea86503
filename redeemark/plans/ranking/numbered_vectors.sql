-- Each distinct list of model inputs with a number that stands for it.
SELECT features, row_number() OVER (ORDER BY features) AS vector_id
FROM (SELECT DISTINCT features FROM receipt_vectors)
