-- Each saved view with the orders that pass its three label slicers, and if they pass the others.
-- uses: transform_processed_orders
SELECT view_id, orders.*,
    (coalesce(len(pick_years), 0) = 0 OR list_contains(pick_years, year)) IS TRUE AS in_years,
    (coalesce(len(pick_quarters), 0) = 0 OR list_contains(pick_quarters, quarter)) IS TRUE
        AS in_quarters
FROM dashboard_views JOIN transform_processed_orders AS orders
    ON (coalesce(len(pick_categories), 0) = 0 OR list_contains(pick_categories, product_category))
    AND (coalesce(len(pick_regions), 0) = 0 OR list_contains(pick_regions, customer_region))
    AND (coalesce(len(pick_payments), 0) = 0 OR list_contains(pick_payments, payment_method))
