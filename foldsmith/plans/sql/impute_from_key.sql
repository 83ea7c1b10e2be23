WITH implied AS (
    SELECT terminal_id, category_code, min(merchant_id) AS only_merchant
    FROM card_payments
    GROUP BY ALL
    HAVING count(DISTINCT merchant_id) = 1
)
SELECT payment_id, terminal_id, category_code, coalesce(merchant_id, only_merchant) AS merchant_id,
       card_payments.merchant_id IS NULL AND only_merchant IS NOT NULL AS imputed
FROM card_payments LEFT JOIN implied USING (terminal_id, category_code)
