-- uses: equity_offerings, listed_offerings, labelled_offerings, pending_offerings
SELECT 'all' AS population, count(*) AS row_count, count(DISTINCT symbol) AS symbol_count FROM offerings
UNION ALL SELECT 'equity', count(*), count(DISTINCT symbol) FROM equity_offerings
UNION ALL SELECT 'listed', count(*), count(DISTINCT symbol) FROM listed_offerings
UNION ALL SELECT 'labelled', count(*), count(DISTINCT symbol) FROM labelled_offerings
UNION ALL SELECT 'pending', count(*), count(DISTINCT symbol) FROM pending_offerings
