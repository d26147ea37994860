-- The batch of every raw purchase row.
SELECT src_ord, ((row_number() OVER (ORDER BY src_ord) - 1) // 200000 + 1)::INT AS batch_id FROM raw_transactions
