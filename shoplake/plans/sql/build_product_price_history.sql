-- Type-2 product price history.
SELECT * FROM price_history_view
