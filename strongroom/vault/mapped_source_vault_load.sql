WITH offered (table_name, key, precedence, source) AS (
    SELECT 'hub_customer', c_custkey::VARCHAR, 1, 'customer' FROM customer
    UNION ALL SELECT 'hub_customer', o_custkey::VARCHAR, 2, 'orders' FROM orders
    UNION ALL SELECT 'hub_order', o_orderkey::VARCHAR, 1, 'orders' FROM orders
    UNION ALL SELECT 'hub_order', l_orderkey::VARCHAR, 2, 'lineitem' FROM lineitem
    UNION ALL SELECT 'hub_part', l_partkey::VARCHAR, 1, 'lineitem' FROM lineitem
    UNION ALL SELECT 'link_customer_order', o_custkey || ' ' || o_orderkey, 1, 'orders' FROM orders
    UNION ALL SELECT 'link_order_part', l_orderkey || ' ' || l_partkey, 1, 'lineitem' FROM lineitem
    UNION ALL
    SELECT 'sat_order', o_orderkey || (o_orderstatus, o_totalprice, o_orderpriority), 1, 'orders'
    FROM orders
),
kept AS (
    SELECT table_name, key, arg_min(source, precedence) AS record_source
    FROM offered
    WHERE key IS NOT NULL
    GROUP BY ALL
)
SELECT table_name, record_source, count(*) AS row_count FROM kept GROUP BY ALL
