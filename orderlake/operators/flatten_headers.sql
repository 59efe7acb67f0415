-- Header table of the nested store.
SELECT id, customer_name, customer_address, customer_phone_number, total_price, order_date, status
FROM stored_orders
