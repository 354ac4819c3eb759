SELECT order_id, CAST(profit AS DOUBLE) AS profit FROM run_profits
