SELECT * EXCLUDE (change_type) FROM merge_order_updates
