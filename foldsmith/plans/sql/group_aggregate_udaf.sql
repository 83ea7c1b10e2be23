SELECT merchant_id, avg(amount) AS amount_merchant_id_mean, mad(amount) AS amount_merchant_id_mad
FROM {payments}
GROUP BY merchant_id
