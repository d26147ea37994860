SELECT src_ord, CASE WHEN rtrim(COLUMNS('status|frequency|postal'), ' ') != ''
    THEN COLUMNS('status|frequency|postal') END
FROM raw_customers
