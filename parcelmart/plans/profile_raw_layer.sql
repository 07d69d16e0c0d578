SELECT 'order_headers' AS table_name, 'order_id' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE order_id IS NULL) AS BIGINT) AS null_count, CAST(count(*) FILTER (WHERE order_id = '') AS BIGINT) AS empty_count, CAST(count(*) FILTER (WHERE trim(order_id) = '') AS BIGINT) AS blank_count, CAST(count(DISTINCT order_id) AS BIGINT) AS distinct_count, CAST(min(length(order_id)) AS INTEGER) AS min_length, CAST(max(length(order_id)) AS INTEGER) AS max_length FROM order_headers
UNION ALL
SELECT 'order_headers' AS table_name, 'customer_id' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE customer_id IS NULL) AS BIGINT) AS null_count, CAST(count(*) FILTER (WHERE customer_id = '') AS BIGINT) AS empty_count, CAST(count(*) FILTER (WHERE trim(customer_id) = '') AS BIGINT) AS blank_count, CAST(count(DISTINCT customer_id) AS BIGINT) AS distinct_count, CAST(min(length(customer_id)) AS INTEGER) AS min_length, CAST(max(length(customer_id)) AS INTEGER) AS max_length FROM order_headers
UNION ALL
SELECT 'order_headers' AS table_name, 'order_status' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE order_status IS NULL) AS BIGINT) AS null_count, CAST(count(*) FILTER (WHERE order_status = '') AS BIGINT) AS empty_count, CAST(count(*) FILTER (WHERE trim(order_status) = '') AS BIGINT) AS blank_count, CAST(count(DISTINCT order_status) AS BIGINT) AS distinct_count, CAST(min(length(order_status)) AS INTEGER) AS min_length, CAST(max(length(order_status)) AS INTEGER) AS max_length FROM order_headers
UNION ALL
SELECT 'order_headers' AS table_name, 'order_purchase_timestamp' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE order_purchase_timestamp IS NULL) AS BIGINT) AS null_count, CAST(count(*) FILTER (WHERE order_purchase_timestamp = '') AS BIGINT) AS empty_count, CAST(count(*) FILTER (WHERE trim(order_purchase_timestamp) = '') AS BIGINT) AS blank_count, CAST(count(DISTINCT order_purchase_timestamp) AS BIGINT) AS distinct_count, CAST(min(length(order_purchase_timestamp)) AS INTEGER) AS min_length, CAST(max(length(order_purchase_timestamp)) AS INTEGER) AS max_length FROM order_headers
UNION ALL
SELECT 'order_headers' AS table_name, 'order_approved_at' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE order_approved_at IS NULL) AS BIGINT) AS null_count, CAST(count(*) FILTER (WHERE order_approved_at = '') AS BIGINT) AS empty_count, CAST(count(*) FILTER (WHERE trim(order_approved_at) = '') AS BIGINT) AS blank_count, CAST(count(DISTINCT order_approved_at) AS BIGINT) AS distinct_count, CAST(min(length(order_approved_at)) AS INTEGER) AS min_length, CAST(max(length(order_approved_at)) AS INTEGER) AS max_length FROM order_headers
UNION ALL
SELECT 'order_headers' AS table_name, 'order_delivered_carrier_date' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE order_delivered_carrier_date IS NULL) AS BIGINT) AS null_count, CAST(count(*) FILTER (WHERE order_delivered_carrier_date = '') AS BIGINT) AS empty_count, CAST(count(*) FILTER (WHERE trim(order_delivered_carrier_date) = '') AS BIGINT) AS blank_count, CAST(count(DISTINCT order_delivered_carrier_date) AS BIGINT) AS distinct_count, CAST(min(length(order_delivered_carrier_date)) AS INTEGER) AS min_length, CAST(max(length(order_delivered_carrier_date)) AS INTEGER) AS max_length FROM order_headers
UNION ALL
SELECT 'order_headers' AS table_name, 'order_delivered_customer_date' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE order_delivered_customer_date IS NULL) AS BIGINT) AS null_count, CAST(count(*) FILTER (WHERE order_delivered_customer_date = '') AS BIGINT) AS empty_count, CAST(count(*) FILTER (WHERE trim(order_delivered_customer_date) = '') AS BIGINT) AS blank_count, CAST(count(DISTINCT order_delivered_customer_date) AS BIGINT) AS distinct_count, CAST(min(length(order_delivered_customer_date)) AS INTEGER) AS min_length, CAST(max(length(order_delivered_customer_date)) AS INTEGER) AS max_length FROM order_headers
UNION ALL
SELECT 'order_headers' AS table_name, 'order_estimated_delivery_date' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE order_estimated_delivery_date IS NULL) AS BIGINT) AS null_count, CAST(count(*) FILTER (WHERE order_estimated_delivery_date = '') AS BIGINT) AS empty_count, CAST(count(*) FILTER (WHERE trim(order_estimated_delivery_date) = '') AS BIGINT) AS blank_count, CAST(count(DISTINCT order_estimated_delivery_date) AS BIGINT) AS distinct_count, CAST(min(length(order_estimated_delivery_date)) AS INTEGER) AS min_length, CAST(max(length(order_estimated_delivery_date)) AS INTEGER) AS max_length FROM order_headers
UNION ALL
SELECT 'order_items' AS table_name, 'order_id' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE order_id IS NULL) AS BIGINT) AS null_count, CAST(count(*) FILTER (WHERE order_id = '') AS BIGINT) AS empty_count, CAST(count(*) FILTER (WHERE trim(order_id) = '') AS BIGINT) AS blank_count, CAST(count(DISTINCT order_id) AS BIGINT) AS distinct_count, CAST(min(length(order_id)) AS INTEGER) AS min_length, CAST(max(length(order_id)) AS INTEGER) AS max_length FROM order_items
UNION ALL
SELECT 'order_items' AS table_name, 'order_item_id' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE order_item_id IS NULL) AS BIGINT) AS null_count, CAST(count(*) FILTER (WHERE order_item_id = '') AS BIGINT) AS empty_count, CAST(count(*) FILTER (WHERE trim(order_item_id) = '') AS BIGINT) AS blank_count, CAST(count(DISTINCT order_item_id) AS BIGINT) AS distinct_count, CAST(min(length(order_item_id)) AS INTEGER) AS min_length, CAST(max(length(order_item_id)) AS INTEGER) AS max_length FROM order_items
UNION ALL
SELECT 'order_items' AS table_name, 'product_id' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE product_id IS NULL) AS BIGINT) AS null_count, CAST(count(*) FILTER (WHERE product_id = '') AS BIGINT) AS empty_count, CAST(count(*) FILTER (WHERE trim(product_id) = '') AS BIGINT) AS blank_count, CAST(count(DISTINCT product_id) AS BIGINT) AS distinct_count, CAST(min(length(product_id)) AS INTEGER) AS min_length, CAST(max(length(product_id)) AS INTEGER) AS max_length FROM order_items
UNION ALL
SELECT 'order_items' AS table_name, 'seller_id' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE seller_id IS NULL) AS BIGINT) AS null_count, CAST(count(*) FILTER (WHERE seller_id = '') AS BIGINT) AS empty_count, CAST(count(*) FILTER (WHERE trim(seller_id) = '') AS BIGINT) AS blank_count, CAST(count(DISTINCT seller_id) AS BIGINT) AS distinct_count, CAST(min(length(seller_id)) AS INTEGER) AS min_length, CAST(max(length(seller_id)) AS INTEGER) AS max_length FROM order_items
UNION ALL
SELECT 'order_items' AS table_name, 'shipping_limit_date' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE shipping_limit_date IS NULL) AS BIGINT) AS null_count, CAST(count(*) FILTER (WHERE shipping_limit_date = '') AS BIGINT) AS empty_count, CAST(count(*) FILTER (WHERE trim(shipping_limit_date) = '') AS BIGINT) AS blank_count, CAST(count(DISTINCT shipping_limit_date) AS BIGINT) AS distinct_count, CAST(min(length(shipping_limit_date)) AS INTEGER) AS min_length, CAST(max(length(shipping_limit_date)) AS INTEGER) AS max_length FROM order_items
UNION ALL
SELECT 'order_items' AS table_name, 'price' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE price IS NULL) AS BIGINT) AS null_count, CAST(count(*) FILTER (WHERE price = '') AS BIGINT) AS empty_count, CAST(count(*) FILTER (WHERE trim(price) = '') AS BIGINT) AS blank_count, CAST(count(DISTINCT price) AS BIGINT) AS distinct_count, CAST(min(length(price)) AS INTEGER) AS min_length, CAST(max(length(price)) AS INTEGER) AS max_length FROM order_items
UNION ALL
SELECT 'order_items' AS table_name, 'freight_value' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE freight_value IS NULL) AS BIGINT) AS null_count, CAST(count(*) FILTER (WHERE freight_value = '') AS BIGINT) AS empty_count, CAST(count(*) FILTER (WHERE trim(freight_value) = '') AS BIGINT) AS blank_count, CAST(count(DISTINCT freight_value) AS BIGINT) AS distinct_count, CAST(min(length(freight_value)) AS INTEGER) AS min_length, CAST(max(length(freight_value)) AS INTEGER) AS max_length FROM order_items
UNION ALL
SELECT 'customers' AS table_name, 'customer_id' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE customer_id IS NULL) AS BIGINT) AS null_count, CAST(count(*) FILTER (WHERE customer_id = '') AS BIGINT) AS empty_count, CAST(count(*) FILTER (WHERE trim(customer_id) = '') AS BIGINT) AS blank_count, CAST(count(DISTINCT customer_id) AS BIGINT) AS distinct_count, CAST(min(length(customer_id)) AS INTEGER) AS min_length, CAST(max(length(customer_id)) AS INTEGER) AS max_length FROM customers
UNION ALL
SELECT 'customers' AS table_name, 'customer_unique_id' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE customer_unique_id IS NULL) AS BIGINT) AS null_count, CAST(count(*) FILTER (WHERE customer_unique_id = '') AS BIGINT) AS empty_count, CAST(count(*) FILTER (WHERE trim(customer_unique_id) = '') AS BIGINT) AS blank_count, CAST(count(DISTINCT customer_unique_id) AS BIGINT) AS distinct_count, CAST(min(length(customer_unique_id)) AS INTEGER) AS min_length, CAST(max(length(customer_unique_id)) AS INTEGER) AS max_length FROM customers
UNION ALL
SELECT 'customers' AS table_name, 'customer_zip_code_prefix' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE customer_zip_code_prefix IS NULL) AS BIGINT) AS null_count, CAST(count(*) FILTER (WHERE customer_zip_code_prefix = '') AS BIGINT) AS empty_count, CAST(count(*) FILTER (WHERE trim(customer_zip_code_prefix) = '') AS BIGINT) AS blank_count, CAST(count(DISTINCT customer_zip_code_prefix) AS BIGINT) AS distinct_count, CAST(min(length(customer_zip_code_prefix)) AS INTEGER) AS min_length, CAST(max(length(customer_zip_code_prefix)) AS INTEGER) AS max_length FROM customers
UNION ALL
SELECT 'customers' AS table_name, 'customer_city' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE customer_city IS NULL) AS BIGINT) AS null_count, CAST(count(*) FILTER (WHERE customer_city = '') AS BIGINT) AS empty_count, CAST(count(*) FILTER (WHERE trim(customer_city) = '') AS BIGINT) AS blank_count, CAST(count(DISTINCT customer_city) AS BIGINT) AS distinct_count, CAST(min(length(customer_city)) AS INTEGER) AS min_length, CAST(max(length(customer_city)) AS INTEGER) AS max_length FROM customers
UNION ALL
SELECT 'customers' AS table_name, 'customer_state' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE customer_state IS NULL) AS BIGINT) AS null_count, CAST(count(*) FILTER (WHERE customer_state = '') AS BIGINT) AS empty_count, CAST(count(*) FILTER (WHERE trim(customer_state) = '') AS BIGINT) AS blank_count, CAST(count(DISTINCT customer_state) AS BIGINT) AS distinct_count, CAST(min(length(customer_state)) AS INTEGER) AS min_length, CAST(max(length(customer_state)) AS INTEGER) AS max_length FROM customers
UNION ALL
SELECT 'sellers' AS table_name, 'seller_id' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE seller_id IS NULL) AS BIGINT) AS null_count, CAST(count(*) FILTER (WHERE seller_id = '') AS BIGINT) AS empty_count, CAST(count(*) FILTER (WHERE trim(seller_id) = '') AS BIGINT) AS blank_count, CAST(count(DISTINCT seller_id) AS BIGINT) AS distinct_count, CAST(min(length(seller_id)) AS INTEGER) AS min_length, CAST(max(length(seller_id)) AS INTEGER) AS max_length FROM sellers
UNION ALL
SELECT 'sellers' AS table_name, 'seller_zip_code_prefix' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE seller_zip_code_prefix IS NULL) AS BIGINT) AS null_count, CAST(count(*) FILTER (WHERE seller_zip_code_prefix = '') AS BIGINT) AS empty_count, CAST(count(*) FILTER (WHERE trim(seller_zip_code_prefix) = '') AS BIGINT) AS blank_count, CAST(count(DISTINCT seller_zip_code_prefix) AS BIGINT) AS distinct_count, CAST(min(length(seller_zip_code_prefix)) AS INTEGER) AS min_length, CAST(max(length(seller_zip_code_prefix)) AS INTEGER) AS max_length FROM sellers
UNION ALL
SELECT 'sellers' AS table_name, 'seller_city' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE seller_city IS NULL) AS BIGINT) AS null_count, CAST(count(*) FILTER (WHERE seller_city = '') AS BIGINT) AS empty_count, CAST(count(*) FILTER (WHERE trim(seller_city) = '') AS BIGINT) AS blank_count, CAST(count(DISTINCT seller_city) AS BIGINT) AS distinct_count, CAST(min(length(seller_city)) AS INTEGER) AS min_length, CAST(max(length(seller_city)) AS INTEGER) AS max_length FROM sellers
UNION ALL
SELECT 'sellers' AS table_name, 'seller_state' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE seller_state IS NULL) AS BIGINT) AS null_count, CAST(count(*) FILTER (WHERE seller_state = '') AS BIGINT) AS empty_count, CAST(count(*) FILTER (WHERE trim(seller_state) = '') AS BIGINT) AS blank_count, CAST(count(DISTINCT seller_state) AS BIGINT) AS distinct_count, CAST(min(length(seller_state)) AS INTEGER) AS min_length, CAST(max(length(seller_state)) AS INTEGER) AS max_length FROM sellers
UNION ALL
SELECT 'products' AS table_name, 'product_id' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE product_id IS NULL) AS BIGINT) AS null_count, CAST(count(*) FILTER (WHERE product_id = '') AS BIGINT) AS empty_count, CAST(count(*) FILTER (WHERE trim(product_id) = '') AS BIGINT) AS blank_count, CAST(count(DISTINCT product_id) AS BIGINT) AS distinct_count, CAST(min(length(product_id)) AS INTEGER) AS min_length, CAST(max(length(product_id)) AS INTEGER) AS max_length FROM products
UNION ALL
SELECT 'products' AS table_name, 'product_category_name' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE product_category_name IS NULL) AS BIGINT) AS null_count, CAST(count(*) FILTER (WHERE product_category_name = '') AS BIGINT) AS empty_count, CAST(count(*) FILTER (WHERE trim(product_category_name) = '') AS BIGINT) AS blank_count, CAST(count(DISTINCT product_category_name) AS BIGINT) AS distinct_count, CAST(min(length(product_category_name)) AS INTEGER) AS min_length, CAST(max(length(product_category_name)) AS INTEGER) AS max_length FROM products
UNION ALL
SELECT 'products' AS table_name, 'product_name_lenght' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE product_name_lenght IS NULL) AS BIGINT) AS null_count, CAST(count(*) FILTER (WHERE product_name_lenght = '') AS BIGINT) AS empty_count, CAST(count(*) FILTER (WHERE trim(product_name_lenght) = '') AS BIGINT) AS blank_count, CAST(count(DISTINCT product_name_lenght) AS BIGINT) AS distinct_count, CAST(min(length(product_name_lenght)) AS INTEGER) AS min_length, CAST(max(length(product_name_lenght)) AS INTEGER) AS max_length FROM products
UNION ALL
SELECT 'products' AS table_name, 'product_description_lenght' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE product_description_lenght IS NULL) AS BIGINT) AS null_count, CAST(count(*) FILTER (WHERE product_description_lenght = '') AS BIGINT) AS empty_count, CAST(count(*) FILTER (WHERE trim(product_description_lenght) = '') AS BIGINT) AS blank_count, CAST(count(DISTINCT product_description_lenght) AS BIGINT) AS distinct_count, CAST(min(length(product_description_lenght)) AS INTEGER) AS min_length, CAST(max(length(product_description_lenght)) AS INTEGER) AS max_length FROM products
UNION ALL
SELECT 'products' AS table_name, 'product_photos_qty' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE product_photos_qty IS NULL) AS BIGINT) AS null_count, CAST(count(*) FILTER (WHERE product_photos_qty = '') AS BIGINT) AS empty_count, CAST(count(*) FILTER (WHERE trim(product_photos_qty) = '') AS BIGINT) AS blank_count, CAST(count(DISTINCT product_photos_qty) AS BIGINT) AS distinct_count, CAST(min(length(product_photos_qty)) AS INTEGER) AS min_length, CAST(max(length(product_photos_qty)) AS INTEGER) AS max_length FROM products
UNION ALL
SELECT 'products' AS table_name, 'product_weight_g' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE product_weight_g IS NULL) AS BIGINT) AS null_count, CAST(count(*) FILTER (WHERE product_weight_g = '') AS BIGINT) AS empty_count, CAST(count(*) FILTER (WHERE trim(product_weight_g) = '') AS BIGINT) AS blank_count, CAST(count(DISTINCT product_weight_g) AS BIGINT) AS distinct_count, CAST(min(length(product_weight_g)) AS INTEGER) AS min_length, CAST(max(length(product_weight_g)) AS INTEGER) AS max_length FROM products
UNION ALL
SELECT 'products' AS table_name, 'product_length_cm' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE product_length_cm IS NULL) AS BIGINT) AS null_count, CAST(count(*) FILTER (WHERE product_length_cm = '') AS BIGINT) AS empty_count, CAST(count(*) FILTER (WHERE trim(product_length_cm) = '') AS BIGINT) AS blank_count, CAST(count(DISTINCT product_length_cm) AS BIGINT) AS distinct_count, CAST(min(length(product_length_cm)) AS INTEGER) AS min_length, CAST(max(length(product_length_cm)) AS INTEGER) AS max_length FROM products
UNION ALL
SELECT 'products' AS table_name, 'product_height_cm' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE product_height_cm IS NULL) AS BIGINT) AS null_count, CAST(count(*) FILTER (WHERE product_height_cm = '') AS BIGINT) AS empty_count, CAST(count(*) FILTER (WHERE trim(product_height_cm) = '') AS BIGINT) AS blank_count, CAST(count(DISTINCT product_height_cm) AS BIGINT) AS distinct_count, CAST(min(length(product_height_cm)) AS INTEGER) AS min_length, CAST(max(length(product_height_cm)) AS INTEGER) AS max_length FROM products
UNION ALL
SELECT 'products' AS table_name, 'product_width_cm' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE product_width_cm IS NULL) AS BIGINT) AS null_count, CAST(count(*) FILTER (WHERE product_width_cm = '') AS BIGINT) AS empty_count, CAST(count(*) FILTER (WHERE trim(product_width_cm) = '') AS BIGINT) AS blank_count, CAST(count(DISTINCT product_width_cm) AS BIGINT) AS distinct_count, CAST(min(length(product_width_cm)) AS INTEGER) AS min_length, CAST(max(length(product_width_cm)) AS INTEGER) AS max_length FROM products
UNION ALL
SELECT 'category_names' AS table_name, 'product_category_name' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE product_category_name IS NULL) AS BIGINT) AS null_count, CAST(count(*) FILTER (WHERE product_category_name = '') AS BIGINT) AS empty_count, CAST(count(*) FILTER (WHERE trim(product_category_name) = '') AS BIGINT) AS blank_count, CAST(count(DISTINCT product_category_name) AS BIGINT) AS distinct_count, CAST(min(length(product_category_name)) AS INTEGER) AS min_length, CAST(max(length(product_category_name)) AS INTEGER) AS max_length FROM category_names
UNION ALL
SELECT 'category_names' AS table_name, 'product_category_name_english' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE product_category_name_english IS NULL) AS BIGINT) AS null_count, CAST(count(*) FILTER (WHERE product_category_name_english = '') AS BIGINT) AS empty_count, CAST(count(*) FILTER (WHERE trim(product_category_name_english) = '') AS BIGINT) AS blank_count, CAST(count(DISTINCT product_category_name_english) AS BIGINT) AS distinct_count, CAST(min(length(product_category_name_english)) AS INTEGER) AS min_length, CAST(max(length(product_category_name_english)) AS INTEGER) AS max_length FROM category_names
UNION ALL
SELECT 'order_payments' AS table_name, 'order_id' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE order_id IS NULL) AS BIGINT) AS null_count, CAST(count(*) FILTER (WHERE order_id = '') AS BIGINT) AS empty_count, CAST(count(*) FILTER (WHERE trim(order_id) = '') AS BIGINT) AS blank_count, CAST(count(DISTINCT order_id) AS BIGINT) AS distinct_count, CAST(min(length(order_id)) AS INTEGER) AS min_length, CAST(max(length(order_id)) AS INTEGER) AS max_length FROM order_payments
UNION ALL
SELECT 'order_payments' AS table_name, 'payment_sequential' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE payment_sequential IS NULL) AS BIGINT) AS null_count, CAST(count(*) FILTER (WHERE payment_sequential = '') AS BIGINT) AS empty_count, CAST(count(*) FILTER (WHERE trim(payment_sequential) = '') AS BIGINT) AS blank_count, CAST(count(DISTINCT payment_sequential) AS BIGINT) AS distinct_count, CAST(min(length(payment_sequential)) AS INTEGER) AS min_length, CAST(max(length(payment_sequential)) AS INTEGER) AS max_length FROM order_payments
UNION ALL
SELECT 'order_payments' AS table_name, 'payment_type' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE payment_type IS NULL) AS BIGINT) AS null_count, CAST(count(*) FILTER (WHERE payment_type = '') AS BIGINT) AS empty_count, CAST(count(*) FILTER (WHERE trim(payment_type) = '') AS BIGINT) AS blank_count, CAST(count(DISTINCT payment_type) AS BIGINT) AS distinct_count, CAST(min(length(payment_type)) AS INTEGER) AS min_length, CAST(max(length(payment_type)) AS INTEGER) AS max_length FROM order_payments
UNION ALL
SELECT 'order_payments' AS table_name, 'payment_installments' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE payment_installments IS NULL) AS BIGINT) AS null_count, CAST(count(*) FILTER (WHERE payment_installments = '') AS BIGINT) AS empty_count, CAST(count(*) FILTER (WHERE trim(payment_installments) = '') AS BIGINT) AS blank_count, CAST(count(DISTINCT payment_installments) AS BIGINT) AS distinct_count, CAST(min(length(payment_installments)) AS INTEGER) AS min_length, CAST(max(length(payment_installments)) AS INTEGER) AS max_length FROM order_payments
UNION ALL
SELECT 'order_payments' AS table_name, 'payment_value' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE payment_value IS NULL) AS BIGINT) AS null_count, CAST(count(*) FILTER (WHERE payment_value = '') AS BIGINT) AS empty_count, CAST(count(*) FILTER (WHERE trim(payment_value) = '') AS BIGINT) AS blank_count, CAST(count(DISTINCT payment_value) AS BIGINT) AS distinct_count, CAST(min(length(payment_value)) AS INTEGER) AS min_length, CAST(max(length(payment_value)) AS INTEGER) AS max_length FROM order_payments
UNION ALL
SELECT 'order_reviews' AS table_name, 'review_id' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE review_id IS NULL) AS BIGINT) AS null_count, CAST(count(*) FILTER (WHERE review_id = '') AS BIGINT) AS empty_count, CAST(count(*) FILTER (WHERE trim(review_id) = '') AS BIGINT) AS blank_count, CAST(count(DISTINCT review_id) AS BIGINT) AS distinct_count, CAST(min(length(review_id)) AS INTEGER) AS min_length, CAST(max(length(review_id)) AS INTEGER) AS max_length FROM order_reviews
UNION ALL
SELECT 'order_reviews' AS table_name, 'order_id' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE order_id IS NULL) AS BIGINT) AS null_count, CAST(count(*) FILTER (WHERE order_id = '') AS BIGINT) AS empty_count, CAST(count(*) FILTER (WHERE trim(order_id) = '') AS BIGINT) AS blank_count, CAST(count(DISTINCT order_id) AS BIGINT) AS distinct_count, CAST(min(length(order_id)) AS INTEGER) AS min_length, CAST(max(length(order_id)) AS INTEGER) AS max_length FROM order_reviews
UNION ALL
SELECT 'order_reviews' AS table_name, 'review_score' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE review_score IS NULL) AS BIGINT) AS null_count, CAST(count(*) FILTER (WHERE review_score = '') AS BIGINT) AS empty_count, CAST(count(*) FILTER (WHERE trim(review_score) = '') AS BIGINT) AS blank_count, CAST(count(DISTINCT review_score) AS BIGINT) AS distinct_count, CAST(min(length(review_score)) AS INTEGER) AS min_length, CAST(max(length(review_score)) AS INTEGER) AS max_length FROM order_reviews
UNION ALL
SELECT 'order_reviews' AS table_name, 'review_comment_title' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE review_comment_title IS NULL) AS BIGINT) AS null_count, CAST(count(*) FILTER (WHERE review_comment_title = '') AS BIGINT) AS empty_count, CAST(count(*) FILTER (WHERE trim(review_comment_title) = '') AS BIGINT) AS blank_count, CAST(count(DISTINCT review_comment_title) AS BIGINT) AS distinct_count, CAST(min(length(review_comment_title)) AS INTEGER) AS min_length, CAST(max(length(review_comment_title)) AS INTEGER) AS max_length FROM order_reviews
UNION ALL
SELECT 'order_reviews' AS table_name, 'review_comment_message' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE review_comment_message IS NULL) AS BIGINT) AS null_count, CAST(count(*) FILTER (WHERE review_comment_message = '') AS BIGINT) AS empty_count, CAST(count(*) FILTER (WHERE trim(review_comment_message) = '') AS BIGINT) AS blank_count, CAST(count(DISTINCT review_comment_message) AS BIGINT) AS distinct_count, CAST(min(length(review_comment_message)) AS INTEGER) AS min_length, CAST(max(length(review_comment_message)) AS INTEGER) AS max_length FROM order_reviews
UNION ALL
SELECT 'order_reviews' AS table_name, 'review_creation_date' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE review_creation_date IS NULL) AS BIGINT) AS null_count, CAST(count(*) FILTER (WHERE review_creation_date = '') AS BIGINT) AS empty_count, CAST(count(*) FILTER (WHERE trim(review_creation_date) = '') AS BIGINT) AS blank_count, CAST(count(DISTINCT review_creation_date) AS BIGINT) AS distinct_count, CAST(min(length(review_creation_date)) AS INTEGER) AS min_length, CAST(max(length(review_creation_date)) AS INTEGER) AS max_length FROM order_reviews
UNION ALL
SELECT 'order_reviews' AS table_name, 'review_answer_timestamp' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE review_answer_timestamp IS NULL) AS BIGINT) AS null_count, CAST(count(*) FILTER (WHERE review_answer_timestamp = '') AS BIGINT) AS empty_count, CAST(count(*) FILTER (WHERE trim(review_answer_timestamp) = '') AS BIGINT) AS blank_count, CAST(count(DISTINCT review_answer_timestamp) AS BIGINT) AS distinct_count, CAST(min(length(review_answer_timestamp)) AS INTEGER) AS min_length, CAST(max(length(review_answer_timestamp)) AS INTEGER) AS max_length FROM order_reviews
UNION ALL
SELECT 'geolocation' AS table_name, 'geolocation_zip_code_prefix' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE geolocation_zip_code_prefix IS NULL) AS BIGINT) AS null_count, CAST(count(*) FILTER (WHERE geolocation_zip_code_prefix = '') AS BIGINT) AS empty_count, CAST(count(*) FILTER (WHERE trim(geolocation_zip_code_prefix) = '') AS BIGINT) AS blank_count, CAST(count(DISTINCT geolocation_zip_code_prefix) AS BIGINT) AS distinct_count, CAST(min(length(geolocation_zip_code_prefix)) AS INTEGER) AS min_length, CAST(max(length(geolocation_zip_code_prefix)) AS INTEGER) AS max_length FROM geolocation
UNION ALL
SELECT 'geolocation' AS table_name, 'geolocation_lat' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE geolocation_lat IS NULL) AS BIGINT) AS null_count, CAST(count(*) FILTER (WHERE geolocation_lat = '') AS BIGINT) AS empty_count, CAST(count(*) FILTER (WHERE trim(geolocation_lat) = '') AS BIGINT) AS blank_count, CAST(count(DISTINCT geolocation_lat) AS BIGINT) AS distinct_count, CAST(min(length(geolocation_lat)) AS INTEGER) AS min_length, CAST(max(length(geolocation_lat)) AS INTEGER) AS max_length FROM geolocation
UNION ALL
SELECT 'geolocation' AS table_name, 'geolocation_lng' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE geolocation_lng IS NULL) AS BIGINT) AS null_count, CAST(count(*) FILTER (WHERE geolocation_lng = '') AS BIGINT) AS empty_count, CAST(count(*) FILTER (WHERE trim(geolocation_lng) = '') AS BIGINT) AS blank_count, CAST(count(DISTINCT geolocation_lng) AS BIGINT) AS distinct_count, CAST(min(length(geolocation_lng)) AS INTEGER) AS min_length, CAST(max(length(geolocation_lng)) AS INTEGER) AS max_length FROM geolocation
UNION ALL
SELECT 'geolocation' AS table_name, 'geolocation_city' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE geolocation_city IS NULL) AS BIGINT) AS null_count, CAST(count(*) FILTER (WHERE geolocation_city = '') AS BIGINT) AS empty_count, CAST(count(*) FILTER (WHERE trim(geolocation_city) = '') AS BIGINT) AS blank_count, CAST(count(DISTINCT geolocation_city) AS BIGINT) AS distinct_count, CAST(min(length(geolocation_city)) AS INTEGER) AS min_length, CAST(max(length(geolocation_city)) AS INTEGER) AS max_length FROM geolocation
UNION ALL
SELECT 'geolocation' AS table_name, 'geolocation_state' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE geolocation_state IS NULL) AS BIGINT) AS null_count, CAST(count(*) FILTER (WHERE geolocation_state = '') AS BIGINT) AS empty_count, CAST(count(*) FILTER (WHERE trim(geolocation_state) = '') AS BIGINT) AS blank_count, CAST(count(DISTINCT geolocation_state) AS BIGINT) AS distinct_count, CAST(min(length(geolocation_state)) AS INTEGER) AS min_length, CAST(max(length(geolocation_state)) AS INTEGER) AS max_length FROM geolocation
