SELECT CAST(sum(profit) AS DOUBLE) AS profit FROM run_profits
