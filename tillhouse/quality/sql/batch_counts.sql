-- uses: raw_batches, staged_lines
SELECT batch_id, count(*) AS raw_count, count(t_dat) AS clean_count, count(*) - count(t_dat) AS removed_count
FROM raw_batches LEFT JOIN staged_lines USING (src_ord)
GROUP BY ALL
