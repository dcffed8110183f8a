-- Fully repeated rows per raw dataset (NULL equals NULL when grouping).
WITH g AS (
  SELECT 'raw_sellers' AS table_name, n FROM (SELECT count(*) AS n FROM raw_sellers GROUP BY seller_id, seller_zip_code_prefix, seller_city, seller_state)
  UNION ALL
  SELECT 'raw_orders' AS table_name, n FROM (SELECT count(*) AS n FROM raw_orders GROUP BY order_id, customer_id, order_status, order_purchase_timestamp, order_approved_at, order_delivered_carrier_date, order_delivered_customer_date, order_estimated_delivery_date)
  UNION ALL
  SELECT 'raw_customers' AS table_name, n FROM (SELECT count(*) AS n FROM raw_customers GROUP BY customer_id, customer_unique_id, customer_zip_code_prefix, customer_city, customer_state)
  UNION ALL
  SELECT 'raw_order_items' AS table_name, n FROM (SELECT count(*) AS n FROM raw_order_items GROUP BY order_id, order_item_id, product_id, seller_id, shipping_limit_date, price, freight_value)
  UNION ALL
  SELECT 'raw_order_payments' AS table_name, n FROM (SELECT count(*) AS n FROM raw_order_payments GROUP BY order_id, payment_sequential, payment_type, payment_installments, payment_value)
  UNION ALL
  SELECT 'raw_order_reviews' AS table_name, n FROM (SELECT count(*) AS n FROM raw_order_reviews GROUP BY review_id, order_id, review_score, review_comment_title, review_comment_message, review_creation_date, review_answer_timestamp)
  UNION ALL
  SELECT 'raw_products' AS table_name, n FROM (SELECT count(*) AS n FROM raw_products GROUP BY product_id, product_category_name, product_name_lenght, product_description_lenght, product_photos_qty, product_weight_g, product_length_cm, product_height_cm, product_width_cm)
  UNION ALL
  SELECT 'raw_geolocation' AS table_name, n FROM (SELECT count(*) AS n FROM raw_geolocation GROUP BY geolocation_zip_code_prefix, geolocation_lat, geolocation_lng, geolocation_city, geolocation_state)
  UNION ALL
  SELECT 'raw_category_translation' AS table_name, n FROM (SELECT count(*) AS n FROM raw_category_translation GROUP BY product_category_name, product_category_name_english)
)
SELECT table_name, sum(n) AS rows, count(*) AS distinct_rows, sum(n) - count(*) AS surplus_rows,
  count(*) FILTER (WHERE n > 1) AS repeated_groups, max(n) AS max_copies
FROM g GROUP BY table_name
