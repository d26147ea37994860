-- uses: batch_counts
SELECT unnest([1, 2]) AS run_id, * FROM batch_counts
