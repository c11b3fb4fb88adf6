-- Type-2 shopper history.
SELECT * FROM shopper_history_view
