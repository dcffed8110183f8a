-- Orphan references along the relations implied by column names.
SELECT 'order_items_order_id__orders' AS relation, count(*) AS child_rows,
  count(*) FILTER (WHERE p.v IS NULL) AS orphan_rows,
  count(DISTINCT c.v) FILTER (WHERE p.v IS NULL) AS orphan_values
FROM (SELECT CASE WHEN order_id IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE order_id END AS v FROM raw_order_items) c
LEFT JOIN (SELECT DISTINCT CASE WHEN order_id IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE order_id END AS v FROM raw_orders) p ON c.v = p.v
WHERE c.v IS NOT NULL
UNION ALL
SELECT 'order_items_product_id__products' AS relation, count(*) AS child_rows,
  count(*) FILTER (WHERE p.v IS NULL) AS orphan_rows,
  count(DISTINCT c.v) FILTER (WHERE p.v IS NULL) AS orphan_values
FROM (SELECT CASE WHEN product_id IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE product_id END AS v FROM raw_order_items) c
LEFT JOIN (SELECT DISTINCT CASE WHEN product_id IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE product_id END AS v FROM raw_products) p ON c.v = p.v
WHERE c.v IS NOT NULL
UNION ALL
SELECT 'order_items_seller_id__sellers' AS relation, count(*) AS child_rows,
  count(*) FILTER (WHERE p.v IS NULL) AS orphan_rows,
  count(DISTINCT c.v) FILTER (WHERE p.v IS NULL) AS orphan_values
FROM (SELECT CASE WHEN seller_id IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE seller_id END AS v FROM raw_order_items) c
LEFT JOIN (SELECT DISTINCT CASE WHEN seller_id IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE seller_id END AS v FROM raw_sellers) p ON c.v = p.v
WHERE c.v IS NOT NULL
UNION ALL
SELECT 'order_payments_order_id__orders' AS relation, count(*) AS child_rows,
  count(*) FILTER (WHERE p.v IS NULL) AS orphan_rows,
  count(DISTINCT c.v) FILTER (WHERE p.v IS NULL) AS orphan_values
FROM (SELECT CASE WHEN order_id IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE order_id END AS v FROM raw_order_payments) c
LEFT JOIN (SELECT DISTINCT CASE WHEN order_id IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE order_id END AS v FROM raw_orders) p ON c.v = p.v
WHERE c.v IS NOT NULL
UNION ALL
SELECT 'order_reviews_order_id__orders' AS relation, count(*) AS child_rows,
  count(*) FILTER (WHERE p.v IS NULL) AS orphan_rows,
  count(DISTINCT c.v) FILTER (WHERE p.v IS NULL) AS orphan_values
FROM (SELECT CASE WHEN order_id IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE order_id END AS v FROM raw_order_reviews) c
LEFT JOIN (SELECT DISTINCT CASE WHEN order_id IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE order_id END AS v FROM raw_orders) p ON c.v = p.v
WHERE c.v IS NOT NULL
UNION ALL
SELECT 'orders_customer_id__customers' AS relation, count(*) AS child_rows,
  count(*) FILTER (WHERE p.v IS NULL) AS orphan_rows,
  count(DISTINCT c.v) FILTER (WHERE p.v IS NULL) AS orphan_values
FROM (SELECT CASE WHEN customer_id IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE customer_id END AS v FROM raw_orders) c
LEFT JOIN (SELECT DISTINCT CASE WHEN customer_id IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE customer_id END AS v FROM raw_customers) p ON c.v = p.v
WHERE c.v IS NOT NULL
UNION ALL
SELECT 'products_product_category_name__category_translation' AS relation, count(*) AS child_rows,
  count(*) FILTER (WHERE p.v IS NULL) AS orphan_rows,
  count(DISTINCT c.v) FILTER (WHERE p.v IS NULL) AS orphan_values
FROM (SELECT CASE WHEN product_category_name IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE product_category_name END AS v FROM raw_products) c
LEFT JOIN (SELECT DISTINCT CASE WHEN product_category_name IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE product_category_name END AS v FROM raw_category_translation) p ON c.v = p.v
WHERE c.v IS NOT NULL
UNION ALL
SELECT 'customers_customer_zip_code_prefix__geolocation' AS relation, count(*) AS child_rows,
  count(*) FILTER (WHERE p.v IS NULL) AS orphan_rows,
  count(DISTINCT c.v) FILTER (WHERE p.v IS NULL) AS orphan_values
FROM (SELECT CASE WHEN customer_zip_code_prefix IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE customer_zip_code_prefix END AS v FROM raw_customers) c
LEFT JOIN (SELECT DISTINCT CASE WHEN geolocation_zip_code_prefix IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE geolocation_zip_code_prefix END AS v FROM raw_geolocation) p ON c.v = p.v
WHERE c.v IS NOT NULL
UNION ALL
SELECT 'sellers_seller_zip_code_prefix__geolocation' AS relation, count(*) AS child_rows,
  count(*) FILTER (WHERE p.v IS NULL) AS orphan_rows,
  count(DISTINCT c.v) FILTER (WHERE p.v IS NULL) AS orphan_values
FROM (SELECT CASE WHEN seller_zip_code_prefix IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE seller_zip_code_prefix END AS v FROM raw_sellers) c
LEFT JOIN (SELECT DISTINCT CASE WHEN geolocation_zip_code_prefix IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE geolocation_zip_code_prefix END AS v FROM raw_geolocation) p ON c.v = p.v
WHERE c.v IS NOT NULL
