-- Money text per column: plain, comma, other or missing cells, negatives and range.
SELECT 'raw_order_items' AS table_name, 'price' AS column_name,
  count(*) FILTER (WHERE CASE WHEN (price IS NULL OR price IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) THEN 'missing' WHEN regexp_full_match(price, '-?[0-9]+(\.[0-9]+)?') THEN 'plain' WHEN regexp_full_match(price, '-?[0-9]+(,[0-9]+)?') THEN 'comma' ELSE 'other' END = 'missing') AS missing,
  count(*) FILTER (WHERE CASE WHEN (price IS NULL OR price IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) THEN 'missing' WHEN regexp_full_match(price, '-?[0-9]+(\.[0-9]+)?') THEN 'plain' WHEN regexp_full_match(price, '-?[0-9]+(,[0-9]+)?') THEN 'comma' ELSE 'other' END = 'plain') AS plain,
  count(*) FILTER (WHERE CASE WHEN (price IS NULL OR price IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) THEN 'missing' WHEN regexp_full_match(price, '-?[0-9]+(\.[0-9]+)?') THEN 'plain' WHEN regexp_full_match(price, '-?[0-9]+(,[0-9]+)?') THEN 'comma' ELSE 'other' END = 'comma') AS comma,
  count(*) FILTER (WHERE CASE WHEN (price IS NULL OR price IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) THEN 'missing' WHEN regexp_full_match(price, '-?[0-9]+(\.[0-9]+)?') THEN 'plain' WHEN regexp_full_match(price, '-?[0-9]+(,[0-9]+)?') THEN 'comma' ELSE 'other' END = 'other') AS other,
  count(*) FILTER (WHERE CASE WHEN CASE WHEN (price IS NULL OR price IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) THEN 'missing' WHEN regexp_full_match(price, '-?[0-9]+(\.[0-9]+)?') THEN 'plain' WHEN regexp_full_match(price, '-?[0-9]+(,[0-9]+)?') THEN 'comma' ELSE 'other' END IN ('plain','comma') THEN TRY_CAST(replace(price, ',', '.') AS DECIMAL(38,10)) END < 0) AS negative,
  CAST(min(CASE WHEN CASE WHEN (price IS NULL OR price IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) THEN 'missing' WHEN regexp_full_match(price, '-?[0-9]+(\.[0-9]+)?') THEN 'plain' WHEN regexp_full_match(price, '-?[0-9]+(,[0-9]+)?') THEN 'comma' ELSE 'other' END IN ('plain','comma') THEN TRY_CAST(replace(price, ',', '.') AS DECIMAL(38,10)) END) AS DECIMAL(14,2)) AS min_value,
  CAST(max(CASE WHEN CASE WHEN (price IS NULL OR price IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) THEN 'missing' WHEN regexp_full_match(price, '-?[0-9]+(\.[0-9]+)?') THEN 'plain' WHEN regexp_full_match(price, '-?[0-9]+(,[0-9]+)?') THEN 'comma' ELSE 'other' END IN ('plain','comma') THEN TRY_CAST(replace(price, ',', '.') AS DECIMAL(38,10)) END) AS DECIMAL(14,2)) AS max_value
FROM raw_order_items
UNION ALL
SELECT 'raw_order_items' AS table_name, 'freight_value' AS column_name,
  count(*) FILTER (WHERE CASE WHEN (freight_value IS NULL OR freight_value IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) THEN 'missing' WHEN regexp_full_match(freight_value, '-?[0-9]+(\.[0-9]+)?') THEN 'plain' WHEN regexp_full_match(freight_value, '-?[0-9]+(,[0-9]+)?') THEN 'comma' ELSE 'other' END = 'missing') AS missing,
  count(*) FILTER (WHERE CASE WHEN (freight_value IS NULL OR freight_value IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) THEN 'missing' WHEN regexp_full_match(freight_value, '-?[0-9]+(\.[0-9]+)?') THEN 'plain' WHEN regexp_full_match(freight_value, '-?[0-9]+(,[0-9]+)?') THEN 'comma' ELSE 'other' END = 'plain') AS plain,
  count(*) FILTER (WHERE CASE WHEN (freight_value IS NULL OR freight_value IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) THEN 'missing' WHEN regexp_full_match(freight_value, '-?[0-9]+(\.[0-9]+)?') THEN 'plain' WHEN regexp_full_match(freight_value, '-?[0-9]+(,[0-9]+)?') THEN 'comma' ELSE 'other' END = 'comma') AS comma,
  count(*) FILTER (WHERE CASE WHEN (freight_value IS NULL OR freight_value IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) THEN 'missing' WHEN regexp_full_match(freight_value, '-?[0-9]+(\.[0-9]+)?') THEN 'plain' WHEN regexp_full_match(freight_value, '-?[0-9]+(,[0-9]+)?') THEN 'comma' ELSE 'other' END = 'other') AS other,
  count(*) FILTER (WHERE CASE WHEN CASE WHEN (freight_value IS NULL OR freight_value IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) THEN 'missing' WHEN regexp_full_match(freight_value, '-?[0-9]+(\.[0-9]+)?') THEN 'plain' WHEN regexp_full_match(freight_value, '-?[0-9]+(,[0-9]+)?') THEN 'comma' ELSE 'other' END IN ('plain','comma') THEN TRY_CAST(replace(freight_value, ',', '.') AS DECIMAL(38,10)) END < 0) AS negative,
  CAST(min(CASE WHEN CASE WHEN (freight_value IS NULL OR freight_value IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) THEN 'missing' WHEN regexp_full_match(freight_value, '-?[0-9]+(\.[0-9]+)?') THEN 'plain' WHEN regexp_full_match(freight_value, '-?[0-9]+(,[0-9]+)?') THEN 'comma' ELSE 'other' END IN ('plain','comma') THEN TRY_CAST(replace(freight_value, ',', '.') AS DECIMAL(38,10)) END) AS DECIMAL(14,2)) AS min_value,
  CAST(max(CASE WHEN CASE WHEN (freight_value IS NULL OR freight_value IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) THEN 'missing' WHEN regexp_full_match(freight_value, '-?[0-9]+(\.[0-9]+)?') THEN 'plain' WHEN regexp_full_match(freight_value, '-?[0-9]+(,[0-9]+)?') THEN 'comma' ELSE 'other' END IN ('plain','comma') THEN TRY_CAST(replace(freight_value, ',', '.') AS DECIMAL(38,10)) END) AS DECIMAL(14,2)) AS max_value
FROM raw_order_items
UNION ALL
SELECT 'raw_order_payments' AS table_name, 'payment_value' AS column_name,
  count(*) FILTER (WHERE CASE WHEN (payment_value IS NULL OR payment_value IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) THEN 'missing' WHEN regexp_full_match(payment_value, '-?[0-9]+(\.[0-9]+)?') THEN 'plain' WHEN regexp_full_match(payment_value, '-?[0-9]+(,[0-9]+)?') THEN 'comma' ELSE 'other' END = 'missing') AS missing,
  count(*) FILTER (WHERE CASE WHEN (payment_value IS NULL OR payment_value IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) THEN 'missing' WHEN regexp_full_match(payment_value, '-?[0-9]+(\.[0-9]+)?') THEN 'plain' WHEN regexp_full_match(payment_value, '-?[0-9]+(,[0-9]+)?') THEN 'comma' ELSE 'other' END = 'plain') AS plain,
  count(*) FILTER (WHERE CASE WHEN (payment_value IS NULL OR payment_value IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) THEN 'missing' WHEN regexp_full_match(payment_value, '-?[0-9]+(\.[0-9]+)?') THEN 'plain' WHEN regexp_full_match(payment_value, '-?[0-9]+(,[0-9]+)?') THEN 'comma' ELSE 'other' END = 'comma') AS comma,
  count(*) FILTER (WHERE CASE WHEN (payment_value IS NULL OR payment_value IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) THEN 'missing' WHEN regexp_full_match(payment_value, '-?[0-9]+(\.[0-9]+)?') THEN 'plain' WHEN regexp_full_match(payment_value, '-?[0-9]+(,[0-9]+)?') THEN 'comma' ELSE 'other' END = 'other') AS other,
  count(*) FILTER (WHERE CASE WHEN CASE WHEN (payment_value IS NULL OR payment_value IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) THEN 'missing' WHEN regexp_full_match(payment_value, '-?[0-9]+(\.[0-9]+)?') THEN 'plain' WHEN regexp_full_match(payment_value, '-?[0-9]+(,[0-9]+)?') THEN 'comma' ELSE 'other' END IN ('plain','comma') THEN TRY_CAST(replace(payment_value, ',', '.') AS DECIMAL(38,10)) END < 0) AS negative,
  CAST(min(CASE WHEN CASE WHEN (payment_value IS NULL OR payment_value IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) THEN 'missing' WHEN regexp_full_match(payment_value, '-?[0-9]+(\.[0-9]+)?') THEN 'plain' WHEN regexp_full_match(payment_value, '-?[0-9]+(,[0-9]+)?') THEN 'comma' ELSE 'other' END IN ('plain','comma') THEN TRY_CAST(replace(payment_value, ',', '.') AS DECIMAL(38,10)) END) AS DECIMAL(14,2)) AS min_value,
  CAST(max(CASE WHEN CASE WHEN (payment_value IS NULL OR payment_value IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) THEN 'missing' WHEN regexp_full_match(payment_value, '-?[0-9]+(\.[0-9]+)?') THEN 'plain' WHEN regexp_full_match(payment_value, '-?[0-9]+(,[0-9]+)?') THEN 'comma' ELSE 'other' END IN ('plain','comma') THEN TRY_CAST(replace(payment_value, ',', '.') AS DECIMAL(38,10)) END) AS DECIMAL(14,2)) AS max_value
FROM raw_order_payments
