SELECT merchant_id,
       min(amount) AS amount_merchant_id_min,
       max(amount) AS amount_merchant_id_max,
       median(amount) AS amount_merchant_id_median,
       avg(amount) AS amount_merchant_id_mean,
       var_samp(amount) AS amount_merchant_id_var,
       stddev_samp(amount) AS amount_merchant_id_std,
       min(instalments::DOUBLE) AS instalments_merchant_id_min,
       max(instalments::DOUBLE) AS instalments_merchant_id_max,
       median(instalments::DOUBLE) AS instalments_merchant_id_median,
       avg(instalments) AS instalments_merchant_id_mean,
       var_samp(instalments) AS instalments_merchant_id_var,
       stddev_samp(instalments) AS instalments_merchant_id_std
FROM {payments}
GROUP BY merchant_id
