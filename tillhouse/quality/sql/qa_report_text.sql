-- uses: null_profile, batch_null_profile, batch_counts
WITH figures AS (
    SELECT replace(table_name[5:] || '_summary', 'transactions_', '') AS report,
        column_name, column_no, raw_count, clean_count, null_count
    FROM null_profile
    UNION ALL
    SELECT 'transactions_batch_' || batch_id || '_summary',
        column_name, column_no, batch_counts.raw_count, batch_counts.clean_count, batch_null_profile.null_count
    FROM batch_null_profile JOIN batch_counts USING (batch_id) JOIN null_profile USING (column_name)
    WHERE stage = 'clean' AND table_name = 'stg_transactions'
), shares AS (
    SELECT *, greatest(clean_count, 1) AS total, null_count * 1000000 // total AS whole,
        null_count * 1000000 % total * 2 AS twice_rest,
        whole + (twice_rest > total OR (twice_rest = total AND whole % 2 = 1))::INT AS millionths
    FROM figures
)
SELECT report, unnest(range(1, 9))::INT AS line_no, unnest([
    'QA 報告', repeat('=', 50), format('原始總筆數: {:,}', raw_count), format('清洗後剩餘筆數: {:,}', clean_count),
    format('移除筆數: {:,}', raw_count - clean_count), '', '各欄位 Null 值比例:', repeat('-', 50)]) AS line
FROM figures
WHERE column_no = 1
UNION ALL
SELECT report, 8 + column_no,
    format('{}: Null={:,}, Ratio={}.{:04d}%', column_name, null_count, millionths // 10000, millionths % 10000)
FROM shares
