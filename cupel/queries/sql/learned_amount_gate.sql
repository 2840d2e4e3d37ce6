-- The batch payments outside the range that silver suggests for their currency and channel.
WITH limits AS (
    SELECT currency, pay_channel,
        exp(avg(ln(amount)) - 3 * stddev_samp(ln(amount))) AS low_limit,
        exp(avg(ln(amount)) + 3 * stddev_samp(ln(amount))) AS high_limit,
        count(*) AS n_trained
    FROM silver_payments
    WHERE amount > 0
    GROUP BY currency, pay_channel
    HAVING count(*) >= 30 AND count(DISTINCT amount) > 1
)
SELECT payment_id, currency, pay_channel, amount, low_limit, high_limit, n_trained
FROM bronze_payments JOIN limits USING (currency, pay_channel)
WHERE amount > 0 AND (amount < low_limit OR amount > high_limit)
