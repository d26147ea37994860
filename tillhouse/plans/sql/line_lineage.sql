-- uses: staged_lines, raw_batches
SELECT src_ord, batch_id, (row_number() OVER (PARTITION BY batch_id ORDER BY src_ord))::INT AS row_num_in_batch
FROM staged_lines JOIN raw_batches USING (src_ord)
