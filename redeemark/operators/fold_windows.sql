-- The history window and candidate window of each fold.
SELECT *
FROM (VALUES
    (1, DATE '2016-01-01', DATE '2016-04-13', DATE '2016-04-14', DATE '2016-05-14'),
    (2, DATE '2016-02-01', DATE '2016-05-14', DATE '2016-05-15', DATE '2016-06-15'),
    (3, DATE '2016-03-15', DATE '2016-06-30', NULL, NULL)
) AS windows(fold, history_first, history_last, candidates_first, candidates_last)
