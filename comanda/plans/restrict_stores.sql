-- Unrestricted permissions keep every order.
SELECT * FROM sale_orders
