SELECT merchant_id, make_timestamp(epoch_us(paid_at))::DATE AS paid_on, count(*) AS n_payments,
       min(amount) AS amount_min, max(amount) AS amount_max, avg(amount) AS amount_mean,
       var_samp(amount) AS amount_var, stddev_samp(amount) AS amount_std
FROM {payments}
WHERE paid_at IS NOT NULL
GROUP BY ALL
