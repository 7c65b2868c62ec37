-- Stored results with identical repeated rows removed.
SELECT DISTINCT * FROM test_results
