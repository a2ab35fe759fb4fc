-- With no bounds, lists or status the scope keeps every order.
SELECT * FROM sale_orders
