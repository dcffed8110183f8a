-- First five orders rows by order_id, then the other columns, NULL last.
SELECT * FROM raw_orders
ORDER BY order_id ASC NULLS LAST, customer_id ASC NULLS LAST, order_status ASC NULLS LAST, order_purchase_timestamp ASC NULLS LAST, order_approved_at ASC NULLS LAST, order_delivered_carrier_date ASC NULLS LAST, order_delivered_customer_date ASC NULLS LAST, order_estimated_delivery_date ASC NULLS LAST
LIMIT 5
