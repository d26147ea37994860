-- uses: null_profile
SELECT column_name, raw_count, clean_count, raw_count - clean_count AS removed_count, null_count, null_ratio
FROM null_profile
WHERE table_name = 'stg_transactions'
