-- One row: the missing markers, the white space characters, and the patterns of numbers, integers and dates.
SELECT
    ['', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN',
     '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'] AS markers,
    ['', 'nan', 'None', '<NA>'] AS padded_markers,
    (SELECT string_agg(chr(code::INT), '') FROM range(1, 12289) AS codes(code)
     WHERE regexp_matches(chr(code::INT), '[\pZ\x09-\x0d\x1c-\x1f\x85]')) AS spaces,
    '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?' AS number_pattern,
    '[+-]?[0-9]+' AS integer_pattern,
    '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}( ([01]?[0-9]|2[0-3]):[0-5]?[0-9]:[0-5]?[0-9])?' AS date_pattern
