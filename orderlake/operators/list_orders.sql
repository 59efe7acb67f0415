-- Every stored order, all columns but the batch label.
SELECT id, customer_name, customer_address, customer_phone_number, order_products,
       total_price, order_date, status
FROM stored_orders
