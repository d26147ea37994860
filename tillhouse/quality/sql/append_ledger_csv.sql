-- uses: batch_counts
SELECT 1 AS run_id, * FROM batch_counts
