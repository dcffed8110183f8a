-- Card payments per instalment count with their mean value.
WITH p AS (
WITH n AS (SELECT DISTINCT CASE WHEN order_id IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE order_id END AS order_id, CASE WHEN payment_sequential IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE payment_sequential END AS payment_sequential, CASE WHEN payment_type IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE payment_type END AS payment_type, CASE WHEN payment_installments IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE payment_installments END AS payment_installments, CASE WHEN payment_value IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE payment_value END AS payment_value FROM raw_order_payments)
SELECT order_id, CASE WHEN regexp_full_match(trim(payment_sequential), '[0-9]+') THEN TRY_CAST(trim(payment_sequential) AS INTEGER) END AS payment_sequential, lower(trim(payment_type)) AS payment_type,
  CASE WHEN regexp_full_match(trim(payment_installments), '[0-9]+') THEN TRY_CAST(trim(payment_installments) AS INTEGER) END AS payment_installments, CASE WHEN regexp_full_match(replace(trim(payment_value), ',', '.'), '-?[0-9]+(\.[0-9]{1,2})?') THEN TRY_CAST(replace(trim(payment_value), ',', '.') AS DECIMAL(12,2)) END AS payment_value
FROM n WHERE order_id IS NOT NULL
)
SELECT payment_installments, count(*) AS payments, avg(CAST(payment_value AS DOUBLE)) AS avg_value
FROM p WHERE payment_type = 'credit_card' GROUP BY payment_installments
