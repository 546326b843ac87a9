SELECT order_id, coalesce(lower(rtrim(order_status)) = 'created', false) AS is_created, coalesce(lower(rtrim(order_status)) = 'approved', false) AS is_approved, coalesce(lower(rtrim(order_status)) = 'shipped', false) AS is_shipped, coalesce(lower(rtrim(order_status)) = 'delivered', false) AS is_delivered, coalesce(lower(rtrim(order_status)) = 'canceled', false) AS is_canceled, coalesce(lower(rtrim(order_status)) = 'invoiced', false) AS is_invoiced, coalesce(lower(rtrim(order_status)) = 'processing', false) AS is_processing, coalesce(lower(rtrim(order_status)) = 'unavailable', false) AS is_unavailable FROM shop_orders
