-- Orders, goods value and payments per purchase month.
WITH o AS (
-- One row per order_id: latest parsed purchase time, then the greatest row as text.
WITH n AS (SELECT CASE WHEN order_id IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE order_id END AS order_id, CASE WHEN customer_id IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE customer_id END AS customer_id, CASE WHEN order_status IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE order_status END AS order_status, CASE WHEN order_purchase_timestamp IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE order_purchase_timestamp END AS order_purchase_timestamp, CASE WHEN order_approved_at IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE order_approved_at END AS order_approved_at, CASE WHEN order_delivered_carrier_date IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE order_delivered_carrier_date END AS order_delivered_carrier_date, CASE WHEN order_delivered_customer_date IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE order_delivered_customer_date END AS order_delivered_customer_date, CASE WHEN order_estimated_delivery_date IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE order_estimated_delivery_date END AS order_estimated_delivery_date FROM raw_orders),
r AS (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY CASE WHEN regexp_full_match(order_purchase_timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}') THEN TRY_CAST(replace(order_purchase_timestamp, 'T', ' ') AS TIMESTAMP) END DESC NULLS LAST, order_id DESC NULLS LAST, customer_id DESC NULLS LAST, order_status DESC NULLS LAST, order_purchase_timestamp DESC NULLS LAST, order_approved_at DESC NULLS LAST, order_delivered_carrier_date DESC NULLS LAST, order_delivered_customer_date DESC NULLS LAST, order_estimated_delivery_date DESC NULLS LAST) AS rn FROM n WHERE order_id IS NOT NULL)
SELECT order_id, customer_id, lower(trim(order_status)) AS order_status,
  CASE WHEN regexp_full_match(order_purchase_timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}') THEN TRY_CAST(replace(order_purchase_timestamp, 'T', ' ') AS TIMESTAMP) END AS order_purchase_timestamp,
  CASE WHEN regexp_full_match(order_approved_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}') THEN TRY_CAST(replace(order_approved_at, 'T', ' ') AS TIMESTAMP) END AS order_approved_at,
  CASE WHEN regexp_full_match(order_delivered_carrier_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}') THEN TRY_CAST(replace(order_delivered_carrier_date, 'T', ' ') AS TIMESTAMP) END AS order_delivered_carrier_date,
  CASE WHEN regexp_full_match(order_delivered_customer_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}') THEN TRY_CAST(replace(order_delivered_customer_date, 'T', ' ') AS TIMESTAMP) END AS order_delivered_customer_date,
  CASE WHEN regexp_full_match(order_estimated_delivery_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}') THEN TRY_CAST(replace(order_estimated_delivery_date, 'T', ' ') AS TIMESTAMP) END AS order_estimated_delivery_date
FROM r WHERE rn = 1
), i AS (
-- Distinct order lines with integer line numbers, decimal money and a parsed shipping limit.
WITH n AS (SELECT DISTINCT CASE WHEN order_id IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE order_id END AS order_id, CASE WHEN order_item_id IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE order_item_id END AS order_item_id, CASE WHEN product_id IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE product_id END AS product_id, CASE WHEN seller_id IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE seller_id END AS seller_id, CASE WHEN shipping_limit_date IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE shipping_limit_date END AS shipping_limit_date, CASE WHEN price IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE price END AS price, CASE WHEN freight_value IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE freight_value END AS freight_value FROM raw_order_items)
SELECT order_id, CASE WHEN regexp_full_match(trim(order_item_id), '[0-9]+') THEN TRY_CAST(trim(order_item_id) AS INTEGER) END AS order_item_id, product_id, seller_id,
  CASE WHEN regexp_full_match(shipping_limit_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}') THEN TRY_CAST(replace(shipping_limit_date, 'T', ' ') AS TIMESTAMP) END AS shipping_limit_date,
  CASE WHEN regexp_full_match(replace(trim(price), ',', '.'), '-?[0-9]+(\.[0-9]{1,2})?') THEN TRY_CAST(replace(trim(price), ',', '.') AS DECIMAL(12,2)) END AS price, CASE WHEN regexp_full_match(replace(trim(freight_value), ',', '.'), '-?[0-9]+(\.[0-9]{1,2})?') THEN TRY_CAST(replace(trim(freight_value), ',', '.') AS DECIMAL(12,2)) END AS freight_value
FROM n WHERE order_id IS NOT NULL
), p AS (
-- Distinct payments with integer sequence and instalments and a decimal value.
WITH n AS (SELECT DISTINCT CASE WHEN order_id IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE order_id END AS order_id, CASE WHEN payment_sequential IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE payment_sequential END AS payment_sequential, CASE WHEN payment_type IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE payment_type END AS payment_type, CASE WHEN payment_installments IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE payment_installments END AS payment_installments, CASE WHEN payment_value IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE payment_value END AS payment_value FROM raw_order_payments)
SELECT order_id, CASE WHEN regexp_full_match(trim(payment_sequential), '[0-9]+') THEN TRY_CAST(trim(payment_sequential) AS INTEGER) END AS payment_sequential, lower(trim(payment_type)) AS payment_type,
  CASE WHEN regexp_full_match(trim(payment_installments), '[0-9]+') THEN TRY_CAST(trim(payment_installments) AS INTEGER) END AS payment_installments, CASE WHEN regexp_full_match(replace(trim(payment_value), ',', '.'), '-?[0-9]+(\.[0-9]{1,2})?') THEN TRY_CAST(replace(trim(payment_value), ',', '.') AS DECIMAL(12,2)) END AS payment_value
FROM n WHERE order_id IS NOT NULL
),
g AS (SELECT order_id, sum(coalesce(price, 0) + coalesce(freight_value, 0)) AS goods FROM i GROUP BY order_id),
q AS (SELECT order_id, sum(coalesce(payment_value, 0)) AS paid FROM p GROUP BY order_id)
SELECT strftime(order_purchase_timestamp, '%Y-%m') AS purchase_month, count(*) AS orders,
  CAST(coalesce(sum(goods), 0) AS DECIMAL(18,2)) AS goods_value, CAST(coalesce(sum(paid), 0) AS DECIMAL(18,2)) AS paid
FROM o LEFT JOIN g USING (order_id) LEFT JOIN q USING (order_id)
WHERE order_purchase_timestamp IS NOT NULL GROUP BY 1
