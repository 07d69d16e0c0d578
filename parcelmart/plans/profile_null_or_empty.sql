SELECT 'order_headers' AS table_name, 'order_id' AS column_name, CAST(count(*) FILTER (WHERE order_id IS NULL) AS BIGINT) AS null_count, CAST(count(*) FILTER (WHERE order_id = '') AS BIGINT) AS empty_count, CAST(count(*) FILTER (WHERE order_id IS NULL OR order_id = '') AS BIGINT) AS null_or_empty FROM order_headers
UNION ALL
SELECT 'order_headers' AS table_name, 'customer_id' AS column_name, CAST(count(*) FILTER (WHERE customer_id IS NULL) AS BIGINT) AS null_count, CAST(count(*) FILTER (WHERE customer_id = '') AS BIGINT) AS empty_count, CAST(count(*) FILTER (WHERE customer_id IS NULL OR customer_id = '') AS BIGINT) AS null_or_empty FROM order_headers
UNION ALL
SELECT 'order_headers' AS table_name, 'order_status' AS column_name, CAST(count(*) FILTER (WHERE order_status IS NULL) AS BIGINT) AS null_count, CAST(count(*) FILTER (WHERE order_status = '') AS BIGINT) AS empty_count, CAST(count(*) FILTER (WHERE order_status IS NULL OR order_status = '') AS BIGINT) AS null_or_empty FROM order_headers
UNION ALL
SELECT 'order_headers' AS table_name, 'order_purchase_timestamp' AS column_name, CAST(count(*) FILTER (WHERE order_purchase_timestamp IS NULL) AS BIGINT) AS null_count, CAST(count(*) FILTER (WHERE order_purchase_timestamp = '') AS BIGINT) AS empty_count, CAST(count(*) FILTER (WHERE order_purchase_timestamp IS NULL OR order_purchase_timestamp = '') AS BIGINT) AS null_or_empty FROM order_headers
UNION ALL
SELECT 'order_headers' AS table_name, 'order_approved_at' AS column_name, CAST(count(*) FILTER (WHERE order_approved_at IS NULL) AS BIGINT) AS null_count, CAST(count(*) FILTER (WHERE order_approved_at = '') AS BIGINT) AS empty_count, CAST(count(*) FILTER (WHERE order_approved_at IS NULL OR order_approved_at = '') AS BIGINT) AS null_or_empty FROM order_headers
UNION ALL
SELECT 'order_headers' AS table_name, 'order_delivered_carrier_date' AS column_name, CAST(count(*) FILTER (WHERE order_delivered_carrier_date IS NULL) AS BIGINT) AS null_count, CAST(count(*) FILTER (WHERE order_delivered_carrier_date = '') AS BIGINT) AS empty_count, CAST(count(*) FILTER (WHERE order_delivered_carrier_date IS NULL OR order_delivered_carrier_date = '') AS BIGINT) AS null_or_empty FROM order_headers
UNION ALL
SELECT 'order_headers' AS table_name, 'order_delivered_customer_date' AS column_name, CAST(count(*) FILTER (WHERE order_delivered_customer_date IS NULL) AS BIGINT) AS null_count, CAST(count(*) FILTER (WHERE order_delivered_customer_date = '') AS BIGINT) AS empty_count, CAST(count(*) FILTER (WHERE order_delivered_customer_date IS NULL OR order_delivered_customer_date = '') AS BIGINT) AS null_or_empty FROM order_headers
UNION ALL
SELECT 'order_headers' AS table_name, 'order_estimated_delivery_date' AS column_name, CAST(count(*) FILTER (WHERE order_estimated_delivery_date IS NULL) AS BIGINT) AS null_count, CAST(count(*) FILTER (WHERE order_estimated_delivery_date = '') AS BIGINT) AS empty_count, CAST(count(*) FILTER (WHERE order_estimated_delivery_date IS NULL OR order_estimated_delivery_date = '') AS BIGINT) AS null_or_empty FROM order_headers
UNION ALL
SELECT 'order_items' AS table_name, 'order_id' AS column_name, CAST(count(*) FILTER (WHERE order_id IS NULL) AS BIGINT) AS null_count, CAST(count(*) FILTER (WHERE order_id = '') AS BIGINT) AS empty_count, CAST(count(*) FILTER (WHERE order_id IS NULL OR order_id = '') AS BIGINT) AS null_or_empty FROM order_items
UNION ALL
SELECT 'order_items' AS table_name, 'order_item_id' AS column_name, CAST(count(*) FILTER (WHERE order_item_id IS NULL) AS BIGINT) AS null_count, CAST(count(*) FILTER (WHERE order_item_id = '') AS BIGINT) AS empty_count, CAST(count(*) FILTER (WHERE order_item_id IS NULL OR order_item_id = '') AS BIGINT) AS null_or_empty FROM order_items
UNION ALL
SELECT 'order_items' AS table_name, 'product_id' AS column_name, CAST(count(*) FILTER (WHERE product_id IS NULL) AS BIGINT) AS null_count, CAST(count(*) FILTER (WHERE product_id = '') AS BIGINT) AS empty_count, CAST(count(*) FILTER (WHERE product_id IS NULL OR product_id = '') AS BIGINT) AS null_or_empty FROM order_items
UNION ALL
SELECT 'order_items' AS table_name, 'seller_id' AS column_name, CAST(count(*) FILTER (WHERE seller_id IS NULL) AS BIGINT) AS null_count, CAST(count(*) FILTER (WHERE seller_id = '') AS BIGINT) AS empty_count, CAST(count(*) FILTER (WHERE seller_id IS NULL OR seller_id = '') AS BIGINT) AS null_or_empty FROM order_items
UNION ALL
SELECT 'order_items' AS table_name, 'shipping_limit_date' AS column_name, CAST(count(*) FILTER (WHERE shipping_limit_date IS NULL) AS BIGINT) AS null_count, CAST(count(*) FILTER (WHERE shipping_limit_date = '') AS BIGINT) AS empty_count, CAST(count(*) FILTER (WHERE shipping_limit_date IS NULL OR shipping_limit_date = '') AS BIGINT) AS null_or_empty FROM order_items
UNION ALL
SELECT 'order_items' AS table_name, 'price' AS column_name, CAST(count(*) FILTER (WHERE price IS NULL) AS BIGINT) AS null_count, CAST(count(*) FILTER (WHERE price = '') AS BIGINT) AS empty_count, CAST(count(*) FILTER (WHERE price IS NULL OR price = '') AS BIGINT) AS null_or_empty FROM order_items
UNION ALL
SELECT 'order_items' AS table_name, 'freight_value' AS column_name, CAST(count(*) FILTER (WHERE freight_value IS NULL) AS BIGINT) AS null_count, CAST(count(*) FILTER (WHERE freight_value = '') AS BIGINT) AS empty_count, CAST(count(*) FILTER (WHERE freight_value IS NULL OR freight_value = '') AS BIGINT) AS null_or_empty FROM order_items
UNION ALL
SELECT 'customers' AS table_name, 'customer_id' AS column_name, CAST(count(*) FILTER (WHERE customer_id IS NULL) AS BIGINT) AS null_count, CAST(count(*) FILTER (WHERE customer_id = '') AS BIGINT) AS empty_count, CAST(count(*) FILTER (WHERE customer_id IS NULL OR customer_id = '') AS BIGINT) AS null_or_empty FROM customers
UNION ALL
SELECT 'customers' AS table_name, 'customer_unique_id' AS column_name, CAST(count(*) FILTER (WHERE customer_unique_id IS NULL) AS BIGINT) AS null_count, CAST(count(*) FILTER (WHERE customer_unique_id = '') AS BIGINT) AS empty_count, CAST(count(*) FILTER (WHERE customer_unique_id IS NULL OR customer_unique_id = '') AS BIGINT) AS null_or_empty FROM customers
UNION ALL
SELECT 'customers' AS table_name, 'customer_zip_code_prefix' AS column_name, CAST(count(*) FILTER (WHERE customer_zip_code_prefix IS NULL) AS BIGINT) AS null_count, CAST(count(*) FILTER (WHERE customer_zip_code_prefix = '') AS BIGINT) AS empty_count, CAST(count(*) FILTER (WHERE customer_zip_code_prefix IS NULL OR customer_zip_code_prefix = '') AS BIGINT) AS null_or_empty FROM customers
UNION ALL
SELECT 'customers' AS table_name, 'customer_city' AS column_name, CAST(count(*) FILTER (WHERE customer_city IS NULL) AS BIGINT) AS null_count, CAST(count(*) FILTER (WHERE customer_city = '') AS BIGINT) AS empty_count, CAST(count(*) FILTER (WHERE customer_city IS NULL OR customer_city = '') AS BIGINT) AS null_or_empty FROM customers
UNION ALL
SELECT 'customers' AS table_name, 'customer_state' AS column_name, CAST(count(*) FILTER (WHERE customer_state IS NULL) AS BIGINT) AS null_count, CAST(count(*) FILTER (WHERE customer_state = '') AS BIGINT) AS empty_count, CAST(count(*) FILTER (WHERE customer_state IS NULL OR customer_state = '') AS BIGINT) AS null_or_empty FROM customers
UNION ALL
SELECT 'sellers' AS table_name, 'seller_id' AS column_name, CAST(count(*) FILTER (WHERE seller_id IS NULL) AS BIGINT) AS null_count, CAST(count(*) FILTER (WHERE seller_id = '') AS BIGINT) AS empty_count, CAST(count(*) FILTER (WHERE seller_id IS NULL OR seller_id = '') AS BIGINT) AS null_or_empty FROM sellers
UNION ALL
SELECT 'sellers' AS table_name, 'seller_zip_code_prefix' AS column_name, CAST(count(*) FILTER (WHERE seller_zip_code_prefix IS NULL) AS BIGINT) AS null_count, CAST(count(*) FILTER (WHERE seller_zip_code_prefix = '') AS BIGINT) AS empty_count, CAST(count(*) FILTER (WHERE seller_zip_code_prefix IS NULL OR seller_zip_code_prefix = '') AS BIGINT) AS null_or_empty FROM sellers
UNION ALL
SELECT 'sellers' AS table_name, 'seller_city' AS column_name, CAST(count(*) FILTER (WHERE seller_city IS NULL) AS BIGINT) AS null_count, CAST(count(*) FILTER (WHERE seller_city = '') AS BIGINT) AS empty_count, CAST(count(*) FILTER (WHERE seller_city IS NULL OR seller_city = '') AS BIGINT) AS null_or_empty FROM sellers
UNION ALL
SELECT 'sellers' AS table_name, 'seller_state' AS column_name, CAST(count(*) FILTER (WHERE seller_state IS NULL) AS BIGINT) AS null_count, CAST(count(*) FILTER (WHERE seller_state = '') AS BIGINT) AS empty_count, CAST(count(*) FILTER (WHERE seller_state IS NULL OR seller_state = '') AS BIGINT) AS null_or_empty FROM sellers
UNION ALL
SELECT 'products' AS table_name, 'product_id' AS column_name, CAST(count(*) FILTER (WHERE product_id IS NULL) AS BIGINT) AS null_count, CAST(count(*) FILTER (WHERE product_id = '') AS BIGINT) AS empty_count, CAST(count(*) FILTER (WHERE product_id IS NULL OR product_id = '') AS BIGINT) AS null_or_empty FROM products
UNION ALL
SELECT 'products' AS table_name, 'product_category_name' AS column_name, CAST(count(*) FILTER (WHERE product_category_name IS NULL) AS BIGINT) AS null_count, CAST(count(*) FILTER (WHERE product_category_name = '') AS BIGINT) AS empty_count, CAST(count(*) FILTER (WHERE product_category_name IS NULL OR product_category_name = '') AS BIGINT) AS null_or_empty FROM products
UNION ALL
SELECT 'products' AS table_name, 'product_name_lenght' AS column_name, CAST(count(*) FILTER (WHERE product_name_lenght IS NULL) AS BIGINT) AS null_count, CAST(count(*) FILTER (WHERE product_name_lenght = '') AS BIGINT) AS empty_count, CAST(count(*) FILTER (WHERE product_name_lenght IS NULL OR product_name_lenght = '') AS BIGINT) AS null_or_empty FROM products
UNION ALL
SELECT 'products' AS table_name, 'product_description_lenght' AS column_name, CAST(count(*) FILTER (WHERE product_description_lenght IS NULL) AS BIGINT) AS null_count, CAST(count(*) FILTER (WHERE product_description_lenght = '') AS BIGINT) AS empty_count, CAST(count(*) FILTER (WHERE product_description_lenght IS NULL OR product_description_lenght = '') AS BIGINT) AS null_or_empty FROM products
UNION ALL
SELECT 'products' AS table_name, 'product_photos_qty' AS column_name, CAST(count(*) FILTER (WHERE product_photos_qty IS NULL) AS BIGINT) AS null_count, CAST(count(*) FILTER (WHERE product_photos_qty = '') AS BIGINT) AS empty_count, CAST(count(*) FILTER (WHERE product_photos_qty IS NULL OR product_photos_qty = '') AS BIGINT) AS null_or_empty FROM products
UNION ALL
SELECT 'products' AS table_name, 'product_weight_g' AS column_name, CAST(count(*) FILTER (WHERE product_weight_g IS NULL) AS BIGINT) AS null_count, CAST(count(*) FILTER (WHERE product_weight_g = '') AS BIGINT) AS empty_count, CAST(count(*) FILTER (WHERE product_weight_g IS NULL OR product_weight_g = '') AS BIGINT) AS null_or_empty FROM products
UNION ALL
SELECT 'products' AS table_name, 'product_length_cm' AS column_name, CAST(count(*) FILTER (WHERE product_length_cm IS NULL) AS BIGINT) AS null_count, CAST(count(*) FILTER (WHERE product_length_cm = '') AS BIGINT) AS empty_count, CAST(count(*) FILTER (WHERE product_length_cm IS NULL OR product_length_cm = '') AS BIGINT) AS null_or_empty FROM products
UNION ALL
SELECT 'products' AS table_name, 'product_height_cm' AS column_name, CAST(count(*) FILTER (WHERE product_height_cm IS NULL) AS BIGINT) AS null_count, CAST(count(*) FILTER (WHERE product_height_cm = '') AS BIGINT) AS empty_count, CAST(count(*) FILTER (WHERE product_height_cm IS NULL OR product_height_cm = '') AS BIGINT) AS null_or_empty FROM products
UNION ALL
SELECT 'products' AS table_name, 'product_width_cm' AS column_name, CAST(count(*) FILTER (WHERE product_width_cm IS NULL) AS BIGINT) AS null_count, CAST(count(*) FILTER (WHERE product_width_cm = '') AS BIGINT) AS empty_count, CAST(count(*) FILTER (WHERE product_width_cm IS NULL OR product_width_cm = '') AS BIGINT) AS null_or_empty FROM products
UNION ALL
SELECT 'category_names' AS table_name, 'product_category_name' AS column_name, CAST(count(*) FILTER (WHERE product_category_name IS NULL) AS BIGINT) AS null_count, CAST(count(*) FILTER (WHERE product_category_name = '') AS BIGINT) AS empty_count, CAST(count(*) FILTER (WHERE product_category_name IS NULL OR product_category_name = '') AS BIGINT) AS null_or_empty FROM category_names
UNION ALL
SELECT 'category_names' AS table_name, 'product_category_name_english' AS column_name, CAST(count(*) FILTER (WHERE product_category_name_english IS NULL) AS BIGINT) AS null_count, CAST(count(*) FILTER (WHERE product_category_name_english = '') AS BIGINT) AS empty_count, CAST(count(*) FILTER (WHERE product_category_name_english IS NULL OR product_category_name_english = '') AS BIGINT) AS null_or_empty FROM category_names
UNION ALL
SELECT 'order_payments' AS table_name, 'order_id' AS column_name, CAST(count(*) FILTER (WHERE order_id IS NULL) AS BIGINT) AS null_count, CAST(count(*) FILTER (WHERE order_id = '') AS BIGINT) AS empty_count, CAST(count(*) FILTER (WHERE order_id IS NULL OR order_id = '') AS BIGINT) AS null_or_empty FROM order_payments
UNION ALL
SELECT 'order_payments' AS table_name, 'payment_sequential' AS column_name, CAST(count(*) FILTER (WHERE payment_sequential IS NULL) AS BIGINT) AS null_count, CAST(count(*) FILTER (WHERE payment_sequential = '') AS BIGINT) AS empty_count, CAST(count(*) FILTER (WHERE payment_sequential IS NULL OR payment_sequential = '') AS BIGINT) AS null_or_empty FROM order_payments
UNION ALL
SELECT 'order_payments' AS table_name, 'payment_type' AS column_name, CAST(count(*) FILTER (WHERE payment_type IS NULL) AS BIGINT) AS null_count, CAST(count(*) FILTER (WHERE payment_type = '') AS BIGINT) AS empty_count, CAST(count(*) FILTER (WHERE payment_type IS NULL OR payment_type = '') AS BIGINT) AS null_or_empty FROM order_payments
UNION ALL
SELECT 'order_payments' AS table_name, 'payment_installments' AS column_name, CAST(count(*) FILTER (WHERE payment_installments IS NULL) AS BIGINT) AS null_count, CAST(count(*) FILTER (WHERE payment_installments = '') AS BIGINT) AS empty_count, CAST(count(*) FILTER (WHERE payment_installments IS NULL OR payment_installments = '') AS BIGINT) AS null_or_empty FROM order_payments
UNION ALL
SELECT 'order_payments' AS table_name, 'payment_value' AS column_name, CAST(count(*) FILTER (WHERE payment_value IS NULL) AS BIGINT) AS null_count, CAST(count(*) FILTER (WHERE payment_value = '') AS BIGINT) AS empty_count, CAST(count(*) FILTER (WHERE payment_value IS NULL OR payment_value = '') AS BIGINT) AS null_or_empty FROM order_payments
UNION ALL
SELECT 'order_reviews' AS table_name, 'review_id' AS column_name, CAST(count(*) FILTER (WHERE review_id IS NULL) AS BIGINT) AS null_count, CAST(count(*) FILTER (WHERE review_id = '') AS BIGINT) AS empty_count, CAST(count(*) FILTER (WHERE review_id IS NULL OR review_id = '') AS BIGINT) AS null_or_empty FROM order_reviews
UNION ALL
SELECT 'order_reviews' AS table_name, 'order_id' AS column_name, CAST(count(*) FILTER (WHERE order_id IS NULL) AS BIGINT) AS null_count, CAST(count(*) FILTER (WHERE order_id = '') AS BIGINT) AS empty_count, CAST(count(*) FILTER (WHERE order_id IS NULL OR order_id = '') AS BIGINT) AS null_or_empty FROM order_reviews
UNION ALL
SELECT 'order_reviews' AS table_name, 'review_score' AS column_name, CAST(count(*) FILTER (WHERE review_score IS NULL) AS BIGINT) AS null_count, CAST(count(*) FILTER (WHERE review_score = '') AS BIGINT) AS empty_count, CAST(count(*) FILTER (WHERE review_score IS NULL OR review_score = '') AS BIGINT) AS null_or_empty FROM order_reviews
UNION ALL
SELECT 'order_reviews' AS table_name, 'review_comment_title' AS column_name, CAST(count(*) FILTER (WHERE review_comment_title IS NULL) AS BIGINT) AS null_count, CAST(count(*) FILTER (WHERE review_comment_title = '') AS BIGINT) AS empty_count, CAST(count(*) FILTER (WHERE review_comment_title IS NULL OR review_comment_title = '') AS BIGINT) AS null_or_empty FROM order_reviews
UNION ALL
SELECT 'order_reviews' AS table_name, 'review_comment_message' AS column_name, CAST(count(*) FILTER (WHERE review_comment_message IS NULL) AS BIGINT) AS null_count, CAST(count(*) FILTER (WHERE review_comment_message = '') AS BIGINT) AS empty_count, CAST(count(*) FILTER (WHERE review_comment_message IS NULL OR review_comment_message = '') AS BIGINT) AS null_or_empty FROM order_reviews
UNION ALL
SELECT 'order_reviews' AS table_name, 'review_creation_date' AS column_name, CAST(count(*) FILTER (WHERE review_creation_date IS NULL) AS BIGINT) AS null_count, CAST(count(*) FILTER (WHERE review_creation_date = '') AS BIGINT) AS empty_count, CAST(count(*) FILTER (WHERE review_creation_date IS NULL OR review_creation_date = '') AS BIGINT) AS null_or_empty FROM order_reviews
UNION ALL
SELECT 'order_reviews' AS table_name, 'review_answer_timestamp' AS column_name, CAST(count(*) FILTER (WHERE review_answer_timestamp IS NULL) AS BIGINT) AS null_count, CAST(count(*) FILTER (WHERE review_answer_timestamp = '') AS BIGINT) AS empty_count, CAST(count(*) FILTER (WHERE review_answer_timestamp IS NULL OR review_answer_timestamp = '') AS BIGINT) AS null_or_empty FROM order_reviews
UNION ALL
SELECT 'geolocation' AS table_name, 'geolocation_zip_code_prefix' AS column_name, CAST(count(*) FILTER (WHERE geolocation_zip_code_prefix IS NULL) AS BIGINT) AS null_count, CAST(count(*) FILTER (WHERE geolocation_zip_code_prefix = '') AS BIGINT) AS empty_count, CAST(count(*) FILTER (WHERE geolocation_zip_code_prefix IS NULL OR geolocation_zip_code_prefix = '') AS BIGINT) AS null_or_empty FROM geolocation
UNION ALL
SELECT 'geolocation' AS table_name, 'geolocation_lat' AS column_name, CAST(count(*) FILTER (WHERE geolocation_lat IS NULL) AS BIGINT) AS null_count, CAST(count(*) FILTER (WHERE geolocation_lat = '') AS BIGINT) AS empty_count, CAST(count(*) FILTER (WHERE geolocation_lat IS NULL OR geolocation_lat = '') AS BIGINT) AS null_or_empty FROM geolocation
UNION ALL
SELECT 'geolocation' AS table_name, 'geolocation_lng' AS column_name, CAST(count(*) FILTER (WHERE geolocation_lng IS NULL) AS BIGINT) AS null_count, CAST(count(*) FILTER (WHERE geolocation_lng = '') AS BIGINT) AS empty_count, CAST(count(*) FILTER (WHERE geolocation_lng IS NULL OR geolocation_lng = '') AS BIGINT) AS null_or_empty FROM geolocation
UNION ALL
SELECT 'geolocation' AS table_name, 'geolocation_city' AS column_name, CAST(count(*) FILTER (WHERE geolocation_city IS NULL) AS BIGINT) AS null_count, CAST(count(*) FILTER (WHERE geolocation_city = '') AS BIGINT) AS empty_count, CAST(count(*) FILTER (WHERE geolocation_city IS NULL OR geolocation_city = '') AS BIGINT) AS null_or_empty FROM geolocation
UNION ALL
SELECT 'geolocation' AS table_name, 'geolocation_state' AS column_name, CAST(count(*) FILTER (WHERE geolocation_state IS NULL) AS BIGINT) AS null_count, CAST(count(*) FILTER (WHERE geolocation_state = '') AS BIGINT) AS empty_count, CAST(count(*) FILTER (WHERE geolocation_state IS NULL OR geolocation_state = '') AS BIGINT) AS null_or_empty FROM geolocation
