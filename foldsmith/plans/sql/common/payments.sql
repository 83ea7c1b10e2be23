-- The distinct payments that have a merchant; the amount is null unless finite.
SELECT * REPLACE (CASE WHEN isfinite(amount) THEN amount END AS amount)
FROM (SELECT DISTINCT * FROM card_payments)
WHERE merchant_id IS NOT NULL
