-- stg_transactions, but for its load time.
-- uses: staged_lines, raw_batches
SELECT * EXCLUDE (src_ord), (row_number() OVER (PARTITION BY batch_id ORDER BY src_ord))::INT AS row_num_in_batch
FROM staged_lines JOIN raw_batches USING (src_ord)
