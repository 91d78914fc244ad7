SELECT *, DATE '2024-06-01' AS processing_date FROM loaded_actions
