-- How missing values are spelt per column: true NULLs and each token.
SELECT 'raw_sellers' AS table_name, 'seller_id' AS column_name, seller_id AS spelling, count(*) AS cells,
  count(*) / (SELECT count(*) FROM raw_sellers) AS share
FROM raw_sellers WHERE seller_id IS NULL OR seller_id IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') GROUP BY seller_id
UNION ALL
SELECT 'raw_sellers' AS table_name, 'seller_zip_code_prefix' AS column_name, seller_zip_code_prefix AS spelling, count(*) AS cells,
  count(*) / (SELECT count(*) FROM raw_sellers) AS share
FROM raw_sellers WHERE seller_zip_code_prefix IS NULL OR seller_zip_code_prefix IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') GROUP BY seller_zip_code_prefix
UNION ALL
SELECT 'raw_sellers' AS table_name, 'seller_city' AS column_name, seller_city AS spelling, count(*) AS cells,
  count(*) / (SELECT count(*) FROM raw_sellers) AS share
FROM raw_sellers WHERE seller_city IS NULL OR seller_city IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') GROUP BY seller_city
UNION ALL
SELECT 'raw_sellers' AS table_name, 'seller_state' AS column_name, seller_state AS spelling, count(*) AS cells,
  count(*) / (SELECT count(*) FROM raw_sellers) AS share
FROM raw_sellers WHERE seller_state IS NULL OR seller_state IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') GROUP BY seller_state
UNION ALL
SELECT 'raw_orders' AS table_name, 'order_id' AS column_name, order_id AS spelling, count(*) AS cells,
  count(*) / (SELECT count(*) FROM raw_orders) AS share
FROM raw_orders WHERE order_id IS NULL OR order_id IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') GROUP BY order_id
UNION ALL
SELECT 'raw_orders' AS table_name, 'customer_id' AS column_name, customer_id AS spelling, count(*) AS cells,
  count(*) / (SELECT count(*) FROM raw_orders) AS share
FROM raw_orders WHERE customer_id IS NULL OR customer_id IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') GROUP BY customer_id
UNION ALL
SELECT 'raw_orders' AS table_name, 'order_status' AS column_name, order_status AS spelling, count(*) AS cells,
  count(*) / (SELECT count(*) FROM raw_orders) AS share
FROM raw_orders WHERE order_status IS NULL OR order_status IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') GROUP BY order_status
UNION ALL
SELECT 'raw_orders' AS table_name, 'order_purchase_timestamp' AS column_name, order_purchase_timestamp AS spelling, count(*) AS cells,
  count(*) / (SELECT count(*) FROM raw_orders) AS share
FROM raw_orders WHERE order_purchase_timestamp IS NULL OR order_purchase_timestamp IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') GROUP BY order_purchase_timestamp
UNION ALL
SELECT 'raw_orders' AS table_name, 'order_approved_at' AS column_name, order_approved_at AS spelling, count(*) AS cells,
  count(*) / (SELECT count(*) FROM raw_orders) AS share
FROM raw_orders WHERE order_approved_at IS NULL OR order_approved_at IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') GROUP BY order_approved_at
UNION ALL
SELECT 'raw_orders' AS table_name, 'order_delivered_carrier_date' AS column_name, order_delivered_carrier_date AS spelling, count(*) AS cells,
  count(*) / (SELECT count(*) FROM raw_orders) AS share
FROM raw_orders WHERE order_delivered_carrier_date IS NULL OR order_delivered_carrier_date IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') GROUP BY order_delivered_carrier_date
UNION ALL
SELECT 'raw_orders' AS table_name, 'order_delivered_customer_date' AS column_name, order_delivered_customer_date AS spelling, count(*) AS cells,
  count(*) / (SELECT count(*) FROM raw_orders) AS share
FROM raw_orders WHERE order_delivered_customer_date IS NULL OR order_delivered_customer_date IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') GROUP BY order_delivered_customer_date
UNION ALL
SELECT 'raw_orders' AS table_name, 'order_estimated_delivery_date' AS column_name, order_estimated_delivery_date AS spelling, count(*) AS cells,
  count(*) / (SELECT count(*) FROM raw_orders) AS share
FROM raw_orders WHERE order_estimated_delivery_date IS NULL OR order_estimated_delivery_date IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') GROUP BY order_estimated_delivery_date
UNION ALL
SELECT 'raw_customers' AS table_name, 'customer_id' AS column_name, customer_id AS spelling, count(*) AS cells,
  count(*) / (SELECT count(*) FROM raw_customers) AS share
FROM raw_customers WHERE customer_id IS NULL OR customer_id IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') GROUP BY customer_id
UNION ALL
SELECT 'raw_customers' AS table_name, 'customer_unique_id' AS column_name, customer_unique_id AS spelling, count(*) AS cells,
  count(*) / (SELECT count(*) FROM raw_customers) AS share
FROM raw_customers WHERE customer_unique_id IS NULL OR customer_unique_id IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') GROUP BY customer_unique_id
UNION ALL
SELECT 'raw_customers' AS table_name, 'customer_zip_code_prefix' AS column_name, customer_zip_code_prefix AS spelling, count(*) AS cells,
  count(*) / (SELECT count(*) FROM raw_customers) AS share
FROM raw_customers WHERE customer_zip_code_prefix IS NULL OR customer_zip_code_prefix IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') GROUP BY customer_zip_code_prefix
UNION ALL
SELECT 'raw_customers' AS table_name, 'customer_city' AS column_name, customer_city AS spelling, count(*) AS cells,
  count(*) / (SELECT count(*) FROM raw_customers) AS share
FROM raw_customers WHERE customer_city IS NULL OR customer_city IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') GROUP BY customer_city
UNION ALL
SELECT 'raw_customers' AS table_name, 'customer_state' AS column_name, customer_state AS spelling, count(*) AS cells,
  count(*) / (SELECT count(*) FROM raw_customers) AS share
FROM raw_customers WHERE customer_state IS NULL OR customer_state IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') GROUP BY customer_state
UNION ALL
SELECT 'raw_order_items' AS table_name, 'order_id' AS column_name, order_id AS spelling, count(*) AS cells,
  count(*) / (SELECT count(*) FROM raw_order_items) AS share
FROM raw_order_items WHERE order_id IS NULL OR order_id IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') GROUP BY order_id
UNION ALL
SELECT 'raw_order_items' AS table_name, 'order_item_id' AS column_name, order_item_id AS spelling, count(*) AS cells,
  count(*) / (SELECT count(*) FROM raw_order_items) AS share
FROM raw_order_items WHERE order_item_id IS NULL OR order_item_id IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') GROUP BY order_item_id
UNION ALL
SELECT 'raw_order_items' AS table_name, 'product_id' AS column_name, product_id AS spelling, count(*) AS cells,
  count(*) / (SELECT count(*) FROM raw_order_items) AS share
FROM raw_order_items WHERE product_id IS NULL OR product_id IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') GROUP BY product_id
UNION ALL
SELECT 'raw_order_items' AS table_name, 'seller_id' AS column_name, seller_id AS spelling, count(*) AS cells,
  count(*) / (SELECT count(*) FROM raw_order_items) AS share
FROM raw_order_items WHERE seller_id IS NULL OR seller_id IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') GROUP BY seller_id
UNION ALL
SELECT 'raw_order_items' AS table_name, 'shipping_limit_date' AS column_name, shipping_limit_date AS spelling, count(*) AS cells,
  count(*) / (SELECT count(*) FROM raw_order_items) AS share
FROM raw_order_items WHERE shipping_limit_date IS NULL OR shipping_limit_date IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') GROUP BY shipping_limit_date
UNION ALL
SELECT 'raw_order_items' AS table_name, 'price' AS column_name, price AS spelling, count(*) AS cells,
  count(*) / (SELECT count(*) FROM raw_order_items) AS share
FROM raw_order_items WHERE price IS NULL OR price IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') GROUP BY price
UNION ALL
SELECT 'raw_order_items' AS table_name, 'freight_value' AS column_name, freight_value AS spelling, count(*) AS cells,
  count(*) / (SELECT count(*) FROM raw_order_items) AS share
FROM raw_order_items WHERE freight_value IS NULL OR freight_value IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') GROUP BY freight_value
UNION ALL
SELECT 'raw_order_payments' AS table_name, 'order_id' AS column_name, order_id AS spelling, count(*) AS cells,
  count(*) / (SELECT count(*) FROM raw_order_payments) AS share
FROM raw_order_payments WHERE order_id IS NULL OR order_id IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') GROUP BY order_id
UNION ALL
SELECT 'raw_order_payments' AS table_name, 'payment_sequential' AS column_name, payment_sequential AS spelling, count(*) AS cells,
  count(*) / (SELECT count(*) FROM raw_order_payments) AS share
FROM raw_order_payments WHERE payment_sequential IS NULL OR payment_sequential IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') GROUP BY payment_sequential
UNION ALL
SELECT 'raw_order_payments' AS table_name, 'payment_type' AS column_name, payment_type AS spelling, count(*) AS cells,
  count(*) / (SELECT count(*) FROM raw_order_payments) AS share
FROM raw_order_payments WHERE payment_type IS NULL OR payment_type IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') GROUP BY payment_type
UNION ALL
SELECT 'raw_order_payments' AS table_name, 'payment_installments' AS column_name, payment_installments AS spelling, count(*) AS cells,
  count(*) / (SELECT count(*) FROM raw_order_payments) AS share
FROM raw_order_payments WHERE payment_installments IS NULL OR payment_installments IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') GROUP BY payment_installments
UNION ALL
SELECT 'raw_order_payments' AS table_name, 'payment_value' AS column_name, payment_value AS spelling, count(*) AS cells,
  count(*) / (SELECT count(*) FROM raw_order_payments) AS share
FROM raw_order_payments WHERE payment_value IS NULL OR payment_value IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') GROUP BY payment_value
UNION ALL
SELECT 'raw_order_reviews' AS table_name, 'review_id' AS column_name, review_id AS spelling, count(*) AS cells,
  count(*) / (SELECT count(*) FROM raw_order_reviews) AS share
FROM raw_order_reviews WHERE review_id IS NULL OR review_id IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') GROUP BY review_id
UNION ALL
SELECT 'raw_order_reviews' AS table_name, 'order_id' AS column_name, order_id AS spelling, count(*) AS cells,
  count(*) / (SELECT count(*) FROM raw_order_reviews) AS share
FROM raw_order_reviews WHERE order_id IS NULL OR order_id IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') GROUP BY order_id
UNION ALL
SELECT 'raw_order_reviews' AS table_name, 'review_score' AS column_name, review_score AS spelling, count(*) AS cells,
  count(*) / (SELECT count(*) FROM raw_order_reviews) AS share
FROM raw_order_reviews WHERE review_score IS NULL OR review_score IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') GROUP BY review_score
UNION ALL
SELECT 'raw_order_reviews' AS table_name, 'review_comment_title' AS column_name, review_comment_title AS spelling, count(*) AS cells,
  count(*) / (SELECT count(*) FROM raw_order_reviews) AS share
FROM raw_order_reviews WHERE review_comment_title IS NULL OR review_comment_title IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') GROUP BY review_comment_title
UNION ALL
SELECT 'raw_order_reviews' AS table_name, 'review_comment_message' AS column_name, review_comment_message AS spelling, count(*) AS cells,
  count(*) / (SELECT count(*) FROM raw_order_reviews) AS share
FROM raw_order_reviews WHERE review_comment_message IS NULL OR review_comment_message IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') GROUP BY review_comment_message
UNION ALL
SELECT 'raw_order_reviews' AS table_name, 'review_creation_date' AS column_name, review_creation_date AS spelling, count(*) AS cells,
  count(*) / (SELECT count(*) FROM raw_order_reviews) AS share
FROM raw_order_reviews WHERE review_creation_date IS NULL OR review_creation_date IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') GROUP BY review_creation_date
UNION ALL
SELECT 'raw_order_reviews' AS table_name, 'review_answer_timestamp' AS column_name, review_answer_timestamp AS spelling, count(*) AS cells,
  count(*) / (SELECT count(*) FROM raw_order_reviews) AS share
FROM raw_order_reviews WHERE review_answer_timestamp IS NULL OR review_answer_timestamp IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') GROUP BY review_answer_timestamp
UNION ALL
SELECT 'raw_products' AS table_name, 'product_id' AS column_name, product_id AS spelling, count(*) AS cells,
  count(*) / (SELECT count(*) FROM raw_products) AS share
FROM raw_products WHERE product_id IS NULL OR product_id IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') GROUP BY product_id
UNION ALL
SELECT 'raw_products' AS table_name, 'product_category_name' AS column_name, product_category_name AS spelling, count(*) AS cells,
  count(*) / (SELECT count(*) FROM raw_products) AS share
FROM raw_products WHERE product_category_name IS NULL OR product_category_name IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') GROUP BY product_category_name
UNION ALL
SELECT 'raw_products' AS table_name, 'product_name_lenght' AS column_name, product_name_lenght AS spelling, count(*) AS cells,
  count(*) / (SELECT count(*) FROM raw_products) AS share
FROM raw_products WHERE product_name_lenght IS NULL OR product_name_lenght IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') GROUP BY product_name_lenght
UNION ALL
SELECT 'raw_products' AS table_name, 'product_description_lenght' AS column_name, product_description_lenght AS spelling, count(*) AS cells,
  count(*) / (SELECT count(*) FROM raw_products) AS share
FROM raw_products WHERE product_description_lenght IS NULL OR product_description_lenght IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') GROUP BY product_description_lenght
UNION ALL
SELECT 'raw_products' AS table_name, 'product_photos_qty' AS column_name, product_photos_qty AS spelling, count(*) AS cells,
  count(*) / (SELECT count(*) FROM raw_products) AS share
FROM raw_products WHERE product_photos_qty IS NULL OR product_photos_qty IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') GROUP BY product_photos_qty
UNION ALL
SELECT 'raw_products' AS table_name, 'product_weight_g' AS column_name, product_weight_g AS spelling, count(*) AS cells,
  count(*) / (SELECT count(*) FROM raw_products) AS share
FROM raw_products WHERE product_weight_g IS NULL OR product_weight_g IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') GROUP BY product_weight_g
UNION ALL
SELECT 'raw_products' AS table_name, 'product_length_cm' AS column_name, product_length_cm AS spelling, count(*) AS cells,
  count(*) / (SELECT count(*) FROM raw_products) AS share
FROM raw_products WHERE product_length_cm IS NULL OR product_length_cm IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') GROUP BY product_length_cm
UNION ALL
SELECT 'raw_products' AS table_name, 'product_height_cm' AS column_name, product_height_cm AS spelling, count(*) AS cells,
  count(*) / (SELECT count(*) FROM raw_products) AS share
FROM raw_products WHERE product_height_cm IS NULL OR product_height_cm IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') GROUP BY product_height_cm
UNION ALL
SELECT 'raw_products' AS table_name, 'product_width_cm' AS column_name, product_width_cm AS spelling, count(*) AS cells,
  count(*) / (SELECT count(*) FROM raw_products) AS share
FROM raw_products WHERE product_width_cm IS NULL OR product_width_cm IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') GROUP BY product_width_cm
UNION ALL
SELECT 'raw_geolocation' AS table_name, 'geolocation_zip_code_prefix' AS column_name, geolocation_zip_code_prefix AS spelling, count(*) AS cells,
  count(*) / (SELECT count(*) FROM raw_geolocation) AS share
FROM raw_geolocation WHERE geolocation_zip_code_prefix IS NULL OR geolocation_zip_code_prefix IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') GROUP BY geolocation_zip_code_prefix
UNION ALL
SELECT 'raw_geolocation' AS table_name, 'geolocation_lat' AS column_name, geolocation_lat AS spelling, count(*) AS cells,
  count(*) / (SELECT count(*) FROM raw_geolocation) AS share
FROM raw_geolocation WHERE geolocation_lat IS NULL OR geolocation_lat IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') GROUP BY geolocation_lat
UNION ALL
SELECT 'raw_geolocation' AS table_name, 'geolocation_lng' AS column_name, geolocation_lng AS spelling, count(*) AS cells,
  count(*) / (SELECT count(*) FROM raw_geolocation) AS share
FROM raw_geolocation WHERE geolocation_lng IS NULL OR geolocation_lng IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') GROUP BY geolocation_lng
UNION ALL
SELECT 'raw_geolocation' AS table_name, 'geolocation_city' AS column_name, geolocation_city AS spelling, count(*) AS cells,
  count(*) / (SELECT count(*) FROM raw_geolocation) AS share
FROM raw_geolocation WHERE geolocation_city IS NULL OR geolocation_city IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') GROUP BY geolocation_city
UNION ALL
SELECT 'raw_geolocation' AS table_name, 'geolocation_state' AS column_name, geolocation_state AS spelling, count(*) AS cells,
  count(*) / (SELECT count(*) FROM raw_geolocation) AS share
FROM raw_geolocation WHERE geolocation_state IS NULL OR geolocation_state IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') GROUP BY geolocation_state
UNION ALL
SELECT 'raw_category_translation' AS table_name, 'product_category_name' AS column_name, product_category_name AS spelling, count(*) AS cells,
  count(*) / (SELECT count(*) FROM raw_category_translation) AS share
FROM raw_category_translation WHERE product_category_name IS NULL OR product_category_name IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') GROUP BY product_category_name
UNION ALL
SELECT 'raw_category_translation' AS table_name, 'product_category_name_english' AS column_name, product_category_name_english AS spelling, count(*) AS cells,
  count(*) / (SELECT count(*) FROM raw_category_translation) AS share
FROM raw_category_translation WHERE product_category_name_english IS NULL OR product_category_name_english IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') GROUP BY product_category_name_english
