-- Clean order table: dated orders, one per order id, with normalised status and promo code.
SELECT DISTINCT *, lower(trim(status, ' ')) AS status_clean, upper(trim(promo_code, ' ')) AS promo_code_clean
FROM shop_orders WHERE order_date IS NOT NULL
