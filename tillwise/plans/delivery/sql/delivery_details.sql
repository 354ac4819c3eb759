SELECT * EXCLUDE (elapsed_min) REPLACE (elapsed_min AS time_btw_order_pickup)
FROM rated_deliveries
