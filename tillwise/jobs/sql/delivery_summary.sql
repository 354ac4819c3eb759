SELECT * FROM rated_deliveries
