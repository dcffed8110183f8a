-- Time text per column: standard, T-separated, invalid or missing cells.
SELECT 'raw_orders' AS table_name, 'order_purchase_timestamp' AS column_name,
  count(*) FILTER (WHERE CASE WHEN (order_purchase_timestamp IS NULL OR order_purchase_timestamp IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) THEN 'missing' WHEN regexp_full_match(order_purchase_timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') AND TRY_CAST(replace(order_purchase_timestamp, 'T', ' ') AS TIMESTAMP) IS NOT NULL THEN 'standard' WHEN regexp_full_match(order_purchase_timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}') AND TRY_CAST(replace(order_purchase_timestamp, 'T', ' ') AS TIMESTAMP) IS NOT NULL THEN 'alternative' ELSE 'invalid' END = 'missing') AS missing,
  count(*) FILTER (WHERE CASE WHEN (order_purchase_timestamp IS NULL OR order_purchase_timestamp IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) THEN 'missing' WHEN regexp_full_match(order_purchase_timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') AND TRY_CAST(replace(order_purchase_timestamp, 'T', ' ') AS TIMESTAMP) IS NOT NULL THEN 'standard' WHEN regexp_full_match(order_purchase_timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}') AND TRY_CAST(replace(order_purchase_timestamp, 'T', ' ') AS TIMESTAMP) IS NOT NULL THEN 'alternative' ELSE 'invalid' END = 'standard') AS standard,
  count(*) FILTER (WHERE CASE WHEN (order_purchase_timestamp IS NULL OR order_purchase_timestamp IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) THEN 'missing' WHEN regexp_full_match(order_purchase_timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') AND TRY_CAST(replace(order_purchase_timestamp, 'T', ' ') AS TIMESTAMP) IS NOT NULL THEN 'standard' WHEN regexp_full_match(order_purchase_timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}') AND TRY_CAST(replace(order_purchase_timestamp, 'T', ' ') AS TIMESTAMP) IS NOT NULL THEN 'alternative' ELSE 'invalid' END = 'alternative') AS alternative,
  count(*) FILTER (WHERE CASE WHEN (order_purchase_timestamp IS NULL OR order_purchase_timestamp IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) THEN 'missing' WHEN regexp_full_match(order_purchase_timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') AND TRY_CAST(replace(order_purchase_timestamp, 'T', ' ') AS TIMESTAMP) IS NOT NULL THEN 'standard' WHEN regexp_full_match(order_purchase_timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}') AND TRY_CAST(replace(order_purchase_timestamp, 'T', ' ') AS TIMESTAMP) IS NOT NULL THEN 'alternative' ELSE 'invalid' END = 'invalid') AS invalid
FROM raw_orders
UNION ALL
SELECT 'raw_orders' AS table_name, 'order_approved_at' AS column_name,
  count(*) FILTER (WHERE CASE WHEN (order_approved_at IS NULL OR order_approved_at IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) THEN 'missing' WHEN regexp_full_match(order_approved_at, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') AND TRY_CAST(replace(order_approved_at, 'T', ' ') AS TIMESTAMP) IS NOT NULL THEN 'standard' WHEN regexp_full_match(order_approved_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}') AND TRY_CAST(replace(order_approved_at, 'T', ' ') AS TIMESTAMP) IS NOT NULL THEN 'alternative' ELSE 'invalid' END = 'missing') AS missing,
  count(*) FILTER (WHERE CASE WHEN (order_approved_at IS NULL OR order_approved_at IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) THEN 'missing' WHEN regexp_full_match(order_approved_at, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') AND TRY_CAST(replace(order_approved_at, 'T', ' ') AS TIMESTAMP) IS NOT NULL THEN 'standard' WHEN regexp_full_match(order_approved_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}') AND TRY_CAST(replace(order_approved_at, 'T', ' ') AS TIMESTAMP) IS NOT NULL THEN 'alternative' ELSE 'invalid' END = 'standard') AS standard,
  count(*) FILTER (WHERE CASE WHEN (order_approved_at IS NULL OR order_approved_at IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) THEN 'missing' WHEN regexp_full_match(order_approved_at, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') AND TRY_CAST(replace(order_approved_at, 'T', ' ') AS TIMESTAMP) IS NOT NULL THEN 'standard' WHEN regexp_full_match(order_approved_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}') AND TRY_CAST(replace(order_approved_at, 'T', ' ') AS TIMESTAMP) IS NOT NULL THEN 'alternative' ELSE 'invalid' END = 'alternative') AS alternative,
  count(*) FILTER (WHERE CASE WHEN (order_approved_at IS NULL OR order_approved_at IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) THEN 'missing' WHEN regexp_full_match(order_approved_at, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') AND TRY_CAST(replace(order_approved_at, 'T', ' ') AS TIMESTAMP) IS NOT NULL THEN 'standard' WHEN regexp_full_match(order_approved_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}') AND TRY_CAST(replace(order_approved_at, 'T', ' ') AS TIMESTAMP) IS NOT NULL THEN 'alternative' ELSE 'invalid' END = 'invalid') AS invalid
FROM raw_orders
UNION ALL
SELECT 'raw_orders' AS table_name, 'order_delivered_carrier_date' AS column_name,
  count(*) FILTER (WHERE CASE WHEN (order_delivered_carrier_date IS NULL OR order_delivered_carrier_date IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) THEN 'missing' WHEN regexp_full_match(order_delivered_carrier_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') AND TRY_CAST(replace(order_delivered_carrier_date, 'T', ' ') AS TIMESTAMP) IS NOT NULL THEN 'standard' WHEN regexp_full_match(order_delivered_carrier_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}') AND TRY_CAST(replace(order_delivered_carrier_date, 'T', ' ') AS TIMESTAMP) IS NOT NULL THEN 'alternative' ELSE 'invalid' END = 'missing') AS missing,
  count(*) FILTER (WHERE CASE WHEN (order_delivered_carrier_date IS NULL OR order_delivered_carrier_date IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) THEN 'missing' WHEN regexp_full_match(order_delivered_carrier_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') AND TRY_CAST(replace(order_delivered_carrier_date, 'T', ' ') AS TIMESTAMP) IS NOT NULL THEN 'standard' WHEN regexp_full_match(order_delivered_carrier_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}') AND TRY_CAST(replace(order_delivered_carrier_date, 'T', ' ') AS TIMESTAMP) IS NOT NULL THEN 'alternative' ELSE 'invalid' END = 'standard') AS standard,
  count(*) FILTER (WHERE CASE WHEN (order_delivered_carrier_date IS NULL OR order_delivered_carrier_date IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) THEN 'missing' WHEN regexp_full_match(order_delivered_carrier_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') AND TRY_CAST(replace(order_delivered_carrier_date, 'T', ' ') AS TIMESTAMP) IS NOT NULL THEN 'standard' WHEN regexp_full_match(order_delivered_carrier_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}') AND TRY_CAST(replace(order_delivered_carrier_date, 'T', ' ') AS TIMESTAMP) IS NOT NULL THEN 'alternative' ELSE 'invalid' END = 'alternative') AS alternative,
  count(*) FILTER (WHERE CASE WHEN (order_delivered_carrier_date IS NULL OR order_delivered_carrier_date IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) THEN 'missing' WHEN regexp_full_match(order_delivered_carrier_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') AND TRY_CAST(replace(order_delivered_carrier_date, 'T', ' ') AS TIMESTAMP) IS NOT NULL THEN 'standard' WHEN regexp_full_match(order_delivered_carrier_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}') AND TRY_CAST(replace(order_delivered_carrier_date, 'T', ' ') AS TIMESTAMP) IS NOT NULL THEN 'alternative' ELSE 'invalid' END = 'invalid') AS invalid
FROM raw_orders
UNION ALL
SELECT 'raw_orders' AS table_name, 'order_delivered_customer_date' AS column_name,
  count(*) FILTER (WHERE CASE WHEN (order_delivered_customer_date IS NULL OR order_delivered_customer_date IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) THEN 'missing' WHEN regexp_full_match(order_delivered_customer_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') AND TRY_CAST(replace(order_delivered_customer_date, 'T', ' ') AS TIMESTAMP) IS NOT NULL THEN 'standard' WHEN regexp_full_match(order_delivered_customer_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}') AND TRY_CAST(replace(order_delivered_customer_date, 'T', ' ') AS TIMESTAMP) IS NOT NULL THEN 'alternative' ELSE 'invalid' END = 'missing') AS missing,
  count(*) FILTER (WHERE CASE WHEN (order_delivered_customer_date IS NULL OR order_delivered_customer_date IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) THEN 'missing' WHEN regexp_full_match(order_delivered_customer_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') AND TRY_CAST(replace(order_delivered_customer_date, 'T', ' ') AS TIMESTAMP) IS NOT NULL THEN 'standard' WHEN regexp_full_match(order_delivered_customer_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}') AND TRY_CAST(replace(order_delivered_customer_date, 'T', ' ') AS TIMESTAMP) IS NOT NULL THEN 'alternative' ELSE 'invalid' END = 'standard') AS standard,
  count(*) FILTER (WHERE CASE WHEN (order_delivered_customer_date IS NULL OR order_delivered_customer_date IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) THEN 'missing' WHEN regexp_full_match(order_delivered_customer_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') AND TRY_CAST(replace(order_delivered_customer_date, 'T', ' ') AS TIMESTAMP) IS NOT NULL THEN 'standard' WHEN regexp_full_match(order_delivered_customer_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}') AND TRY_CAST(replace(order_delivered_customer_date, 'T', ' ') AS TIMESTAMP) IS NOT NULL THEN 'alternative' ELSE 'invalid' END = 'alternative') AS alternative,
  count(*) FILTER (WHERE CASE WHEN (order_delivered_customer_date IS NULL OR order_delivered_customer_date IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) THEN 'missing' WHEN regexp_full_match(order_delivered_customer_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') AND TRY_CAST(replace(order_delivered_customer_date, 'T', ' ') AS TIMESTAMP) IS NOT NULL THEN 'standard' WHEN regexp_full_match(order_delivered_customer_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}') AND TRY_CAST(replace(order_delivered_customer_date, 'T', ' ') AS TIMESTAMP) IS NOT NULL THEN 'alternative' ELSE 'invalid' END = 'invalid') AS invalid
FROM raw_orders
UNION ALL
SELECT 'raw_orders' AS table_name, 'order_estimated_delivery_date' AS column_name,
  count(*) FILTER (WHERE CASE WHEN (order_estimated_delivery_date IS NULL OR order_estimated_delivery_date IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) THEN 'missing' WHEN regexp_full_match(order_estimated_delivery_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') AND TRY_CAST(replace(order_estimated_delivery_date, 'T', ' ') AS TIMESTAMP) IS NOT NULL THEN 'standard' WHEN regexp_full_match(order_estimated_delivery_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}') AND TRY_CAST(replace(order_estimated_delivery_date, 'T', ' ') AS TIMESTAMP) IS NOT NULL THEN 'alternative' ELSE 'invalid' END = 'missing') AS missing,
  count(*) FILTER (WHERE CASE WHEN (order_estimated_delivery_date IS NULL OR order_estimated_delivery_date IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) THEN 'missing' WHEN regexp_full_match(order_estimated_delivery_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') AND TRY_CAST(replace(order_estimated_delivery_date, 'T', ' ') AS TIMESTAMP) IS NOT NULL THEN 'standard' WHEN regexp_full_match(order_estimated_delivery_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}') AND TRY_CAST(replace(order_estimated_delivery_date, 'T', ' ') AS TIMESTAMP) IS NOT NULL THEN 'alternative' ELSE 'invalid' END = 'standard') AS standard,
  count(*) FILTER (WHERE CASE WHEN (order_estimated_delivery_date IS NULL OR order_estimated_delivery_date IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) THEN 'missing' WHEN regexp_full_match(order_estimated_delivery_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') AND TRY_CAST(replace(order_estimated_delivery_date, 'T', ' ') AS TIMESTAMP) IS NOT NULL THEN 'standard' WHEN regexp_full_match(order_estimated_delivery_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}') AND TRY_CAST(replace(order_estimated_delivery_date, 'T', ' ') AS TIMESTAMP) IS NOT NULL THEN 'alternative' ELSE 'invalid' END = 'alternative') AS alternative,
  count(*) FILTER (WHERE CASE WHEN (order_estimated_delivery_date IS NULL OR order_estimated_delivery_date IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) THEN 'missing' WHEN regexp_full_match(order_estimated_delivery_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') AND TRY_CAST(replace(order_estimated_delivery_date, 'T', ' ') AS TIMESTAMP) IS NOT NULL THEN 'standard' WHEN regexp_full_match(order_estimated_delivery_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}') AND TRY_CAST(replace(order_estimated_delivery_date, 'T', ' ') AS TIMESTAMP) IS NOT NULL THEN 'alternative' ELSE 'invalid' END = 'invalid') AS invalid
FROM raw_orders
UNION ALL
SELECT 'raw_order_items' AS table_name, 'shipping_limit_date' AS column_name,
  count(*) FILTER (WHERE CASE WHEN (shipping_limit_date IS NULL OR shipping_limit_date IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) THEN 'missing' WHEN regexp_full_match(shipping_limit_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') AND TRY_CAST(replace(shipping_limit_date, 'T', ' ') AS TIMESTAMP) IS NOT NULL THEN 'standard' WHEN regexp_full_match(shipping_limit_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}') AND TRY_CAST(replace(shipping_limit_date, 'T', ' ') AS TIMESTAMP) IS NOT NULL THEN 'alternative' ELSE 'invalid' END = 'missing') AS missing,
  count(*) FILTER (WHERE CASE WHEN (shipping_limit_date IS NULL OR shipping_limit_date IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) THEN 'missing' WHEN regexp_full_match(shipping_limit_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') AND TRY_CAST(replace(shipping_limit_date, 'T', ' ') AS TIMESTAMP) IS NOT NULL THEN 'standard' WHEN regexp_full_match(shipping_limit_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}') AND TRY_CAST(replace(shipping_limit_date, 'T', ' ') AS TIMESTAMP) IS NOT NULL THEN 'alternative' ELSE 'invalid' END = 'standard') AS standard,
  count(*) FILTER (WHERE CASE WHEN (shipping_limit_date IS NULL OR shipping_limit_date IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) THEN 'missing' WHEN regexp_full_match(shipping_limit_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') AND TRY_CAST(replace(shipping_limit_date, 'T', ' ') AS TIMESTAMP) IS NOT NULL THEN 'standard' WHEN regexp_full_match(shipping_limit_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}') AND TRY_CAST(replace(shipping_limit_date, 'T', ' ') AS TIMESTAMP) IS NOT NULL THEN 'alternative' ELSE 'invalid' END = 'alternative') AS alternative,
  count(*) FILTER (WHERE CASE WHEN (shipping_limit_date IS NULL OR shipping_limit_date IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) THEN 'missing' WHEN regexp_full_match(shipping_limit_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') AND TRY_CAST(replace(shipping_limit_date, 'T', ' ') AS TIMESTAMP) IS NOT NULL THEN 'standard' WHEN regexp_full_match(shipping_limit_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}') AND TRY_CAST(replace(shipping_limit_date, 'T', ' ') AS TIMESTAMP) IS NOT NULL THEN 'alternative' ELSE 'invalid' END = 'invalid') AS invalid
FROM raw_order_items
UNION ALL
SELECT 'raw_order_reviews' AS table_name, 'review_creation_date' AS column_name,
  count(*) FILTER (WHERE CASE WHEN (review_creation_date IS NULL OR review_creation_date IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) THEN 'missing' WHEN regexp_full_match(review_creation_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') AND TRY_CAST(replace(review_creation_date, 'T', ' ') AS TIMESTAMP) IS NOT NULL THEN 'standard' WHEN regexp_full_match(review_creation_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}') AND TRY_CAST(replace(review_creation_date, 'T', ' ') AS TIMESTAMP) IS NOT NULL THEN 'alternative' ELSE 'invalid' END = 'missing') AS missing,
  count(*) FILTER (WHERE CASE WHEN (review_creation_date IS NULL OR review_creation_date IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) THEN 'missing' WHEN regexp_full_match(review_creation_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') AND TRY_CAST(replace(review_creation_date, 'T', ' ') AS TIMESTAMP) IS NOT NULL THEN 'standard' WHEN regexp_full_match(review_creation_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}') AND TRY_CAST(replace(review_creation_date, 'T', ' ') AS TIMESTAMP) IS NOT NULL THEN 'alternative' ELSE 'invalid' END = 'standard') AS standard,
  count(*) FILTER (WHERE CASE WHEN (review_creation_date IS NULL OR review_creation_date IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) THEN 'missing' WHEN regexp_full_match(review_creation_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') AND TRY_CAST(replace(review_creation_date, 'T', ' ') AS TIMESTAMP) IS NOT NULL THEN 'standard' WHEN regexp_full_match(review_creation_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}') AND TRY_CAST(replace(review_creation_date, 'T', ' ') AS TIMESTAMP) IS NOT NULL THEN 'alternative' ELSE 'invalid' END = 'alternative') AS alternative,
  count(*) FILTER (WHERE CASE WHEN (review_creation_date IS NULL OR review_creation_date IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) THEN 'missing' WHEN regexp_full_match(review_creation_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') AND TRY_CAST(replace(review_creation_date, 'T', ' ') AS TIMESTAMP) IS NOT NULL THEN 'standard' WHEN regexp_full_match(review_creation_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}') AND TRY_CAST(replace(review_creation_date, 'T', ' ') AS TIMESTAMP) IS NOT NULL THEN 'alternative' ELSE 'invalid' END = 'invalid') AS invalid
FROM raw_order_reviews
UNION ALL
SELECT 'raw_order_reviews' AS table_name, 'review_answer_timestamp' AS column_name,
  count(*) FILTER (WHERE CASE WHEN (review_answer_timestamp IS NULL OR review_answer_timestamp IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) THEN 'missing' WHEN regexp_full_match(review_answer_timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') AND TRY_CAST(replace(review_answer_timestamp, 'T', ' ') AS TIMESTAMP) IS NOT NULL THEN 'standard' WHEN regexp_full_match(review_answer_timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}') AND TRY_CAST(replace(review_answer_timestamp, 'T', ' ') AS TIMESTAMP) IS NOT NULL THEN 'alternative' ELSE 'invalid' END = 'missing') AS missing,
  count(*) FILTER (WHERE CASE WHEN (review_answer_timestamp IS NULL OR review_answer_timestamp IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) THEN 'missing' WHEN regexp_full_match(review_answer_timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') AND TRY_CAST(replace(review_answer_timestamp, 'T', ' ') AS TIMESTAMP) IS NOT NULL THEN 'standard' WHEN regexp_full_match(review_answer_timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}') AND TRY_CAST(replace(review_answer_timestamp, 'T', ' ') AS TIMESTAMP) IS NOT NULL THEN 'alternative' ELSE 'invalid' END = 'standard') AS standard,
  count(*) FILTER (WHERE CASE WHEN (review_answer_timestamp IS NULL OR review_answer_timestamp IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) THEN 'missing' WHEN regexp_full_match(review_answer_timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') AND TRY_CAST(replace(review_answer_timestamp, 'T', ' ') AS TIMESTAMP) IS NOT NULL THEN 'standard' WHEN regexp_full_match(review_answer_timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}') AND TRY_CAST(replace(review_answer_timestamp, 'T', ' ') AS TIMESTAMP) IS NOT NULL THEN 'alternative' ELSE 'invalid' END = 'alternative') AS alternative,
  count(*) FILTER (WHERE CASE WHEN (review_answer_timestamp IS NULL OR review_answer_timestamp IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) THEN 'missing' WHEN regexp_full_match(review_answer_timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') AND TRY_CAST(replace(review_answer_timestamp, 'T', ' ') AS TIMESTAMP) IS NOT NULL THEN 'standard' WHEN regexp_full_match(review_answer_timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}') AND TRY_CAST(replace(review_answer_timestamp, 'T', ' ') AS TIMESTAMP) IS NOT NULL THEN 'alternative' ELSE 'invalid' END = 'invalid') AS invalid
FROM raw_order_reviews
