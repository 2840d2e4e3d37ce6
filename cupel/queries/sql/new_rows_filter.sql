-- The distinct batch payments that silver does not hold.
SELECT DISTINCT *
FROM bronze_payments
ANTI JOIN silver_payments USING (payment_id, account_id, paid_at, amount, currency, pay_channel, memo)
