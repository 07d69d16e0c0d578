WITH revenue AS (
    SELECT p.product_category, s.seller_id, CAST(sum(i.price) AS DECIMAL(20, 2)) AS revenue
    FROM fact_order_items i JOIN dim_product p ON p.product_sk = i.product_sk JOIN dim_seller s ON s.seller_sk = i.seller_sk
    GROUP BY 1, 2
), ranked AS (
    SELECT product_category, seller_id, revenue,
           CAST(rank() OVER (PARTITION BY product_category ORDER BY revenue DESC) AS INTEGER) AS rank_value,
           CAST(dense_rank() OVER (PARTITION BY product_category ORDER BY revenue DESC) AS INTEGER) AS dense_rank_value,
           CAST(row_number() OVER (PARTITION BY product_category ORDER BY revenue DESC, seller_id) AS INTEGER) AS row_num,
           CAST(sum(revenue) OVER (PARTITION BY product_category ORDER BY revenue DESC, seller_id
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DOUBLE)
               / CAST(sum(revenue) OVER (PARTITION BY product_category) AS DOUBLE) AS cumulative_share
    FROM revenue
)
SELECT * FROM ranked WHERE row_num <= 10
