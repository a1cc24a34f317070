"""Expected results for each question, used for validation with DuckDB.

Each entry is the text after SELECT in a query over the reference queries in `tillbook.expected`.
"""

PRODUCT = "product_id, product_name, category"
MARGINS = f"{PRODUCT}, units_sold, total_revenue, total_profit, profit_margin_pct"

EXPECTED_ANSWERS = {
    "table_sizes": "table_name, clean_rows FROM cleaning_job",
    "repeated_customers": "customer_id, 0 FROM clean_customers LIMIT 0",
    "repeated_orders": "order_id, 0 FROM clean_orders LIMIT 0",
    "lines_without_order": "order_id FROM clean_orders LIMIT 0",
    "orders_without_customer": "order_id, customer_id FROM clean_orders LIMIT 0",
    "deliveries_before_order": "order_id, order_date, delivery_date FROM clean_orders LIMIT 0",
    "ratings_off_scale": "review_id, rating FROM clean_reviews LIMIT 0",
    "impossible_lines": """order_item_id, quantity, unit_price, discount, revenue
        FROM order_items_enriched WHERE revenue < 0""",
    "missing_contact_details": """count(*) - count(customer_name), 0, count(*) - count(city)
        FROM clean_customers""",
    "products_without_margin": """product_id, product_name, cost_price, selling_price
        FROM clean_products WHERE NOT selling_price > cost_price""",
    "order_statuses": "label FROM value_distributions WHERE column_name = 'order_status'",
    "payment_methods": "label FROM value_distributions WHERE column_name = 'payment_method'",
    "shipping_methods": "label FROM value_distributions WHERE column_name = 'shipping_method'",
    "categories": "label FROM value_distributions WHERE column_name = 'category'",
    "headline_figures": "* EXCLUDE (total_customers, repeat_purchase_rate_pct) FROM kpi_summary",
    "monthly_totals": "year_month, revenue, profit, orders FROM monthly_trends",
    "revenue_growth": """year_month, monthly_revenue, prior_month_revenue, mom_growth_pct
        FROM monthly_growth""",
    "best_revenue_month": "year_month, amount FROM best_months WHERE metric = 'revenue'",
    "best_profit_month": "year_month, amount FROM best_months WHERE metric = 'profit'",
    "category_margins": "category, revenue, profit, profit_margin_pct FROM category_pricing_review",
    "top_products_by_revenue": f"""{PRODUCT}, total_revenue, total_profit, shared_rank
        FROM product_leaderboards WHERE board = 'revenue'""",
    "top_products_by_margin": f"{MARGINS} FROM product_leaderboards WHERE board = 'best_margin'",
    "running_revenue": """year_month, monthly_revenue, running_revenue, rolling_3mo_avg_revenue
        FROM monthly_growth""",
    "repeat_purchase_rate": """total_customers, active_customers, repeat_customers,
        repeat_purchase_rate_pct, avg_orders_per_active_customer FROM customer_headline_metrics""",
    "revenue_per_customer": """avg_revenue_per_customer, min_revenue, max_revenue
        FROM customer_headline_metrics""",
    "biggest_spenders": "* EXCLUDE (average_order_value) FROM top_customers",
    "spend_bands": "* FROM customer_revenue_buckets",
    "new_and_returning": """year_month, new_customer_revenue, returning_customer_revenue
        FROM new_vs_returning_revenue""",
    "shrinking_orders": "* FROM declining_customers",
    "biggest_spenders_per_state": "* FROM top_customers_per_state",
    "top_products_by_units": f"""{PRODUCT}, units_sold, total_revenue
        FROM product_leaderboards WHERE board = 'units'""",
    "worst_margins": f"{MARGINS} FROM product_leaderboards WHERE board = 'worst_margin'",
    "category_shares": """category, sum(revenue), {percent(sum(revenue); sum(sum(revenue)) OVER ())}
        FROM sold_lines GROUP BY category""",
    "top_sub_categories": "* EXCLUDE (place) FROM top_sub_categories",
    "discount_bands": "* FROM discount_band_performance",
    "thin_best_sellers": "* FROM high_revenue_low_margin_products",
    "category_leaders": "* FROM best_product_per_category",
    "best_by_equal_tiles": "* FROM rfm_equal_tile_leaders",
    "segment_sizes": "* EXCLUDE (segment_order, pct_of_revenue) FROM rfm_job",
    "best_segments_by_state": """segment, state, customer_count, revenue
        FROM high_value_segments_by_state WHERE ranking = 'by_revenue'""",
    "win_back_targets": """* EXCLUDE (priority, last_category, revenue_at_stake)
        FROM win_back_list WHERE priority <= 20""",
    "revenue_concentration": "top2_pct_revenue FROM segment_concentration",
    "sales_by_state": "state, customers, orders, revenue, avg_order_value FROM state_performance",
    "payment_mix": """payment_method, successful_transactions, revenue, pct_of_revenue
        FROM payment_channel_health WHERE successful_transactions > 0""",
    "payment_failures": """payment_method, total_transactions, failed_transactions, failed_rate_pct
        FROM payment_channel_health""",
    "transit_times": """shipping_method, shipments, avg_transit_days, avg_shipping_cost
        FROM transit_time_by_method""",
    "late_parcels": """shipping_method, shipments, late_shipments, late_delivery_rate_pct
        FROM transit_time_by_method""",
    "category_ratings": "category, review_count, avg_rating FROM rating_by_category",
    "ratings_by_delivery_time": "* EXCLUDE (min_delivery_days) FROM rating_by_delivery_speed",
    "order_growth": """year_month, order_count, prior_month_orders, order_growth_pct
        FROM monthly_growth""",
    "cancellations_by_category": """category, total_orders, cancelled_lines, cancellation_rate_pct
        FROM cancellation_rate_by_category""",
    "busiest_weekdays": "* FROM weekday_pattern",
}
