-- uses: batch_counts, text_rules, null_profile
WITH counts AS (
    SELECT batch_id, 'raw' AS stage, column_name, count(*) AS row_count,
        count(*) FILTER (coalesce(cell, '') IN markers) AS null_count
    FROM raw_transactions UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (src_ord))))
        JOIN raw_batches USING (src_ord), text_rules
    GROUP BY ALL
    UNION ALL
    SELECT batch_id, 'clean', column_name, batch_counts.clean_count, (
        SELECT count(*) FROM staged_cells JOIN raw_batches USING (src_ord)
        WHERE source = 'transactions' AND cell IS NULL
          AND batch_id = batch_counts.batch_id AND column_name = null_profile.column_name)
    FROM batch_counts, null_profile
    WHERE table_name = 'stg_transactions'
)
SELECT *, null_count / greatest(row_count, 1) AS null_ratio FROM counts
