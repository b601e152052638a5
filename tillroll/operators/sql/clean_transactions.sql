-- order headers with an id and a customer, distinct over business columns
SELECT DISTINCT transaction_id, customer_id, transaction_date, transaction_time, payment_method,
       shipping_address, total_amount
FROM shop_transactions WHERE transaction_id IS NOT NULL AND customer_id IS NOT NULL
