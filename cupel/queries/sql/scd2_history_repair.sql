-- The accounts' history as one gapless chain per account.
WITH dated AS (
    SELECT * REPLACE (
        CASE WHEN regexp_full_match(end_date, '\d{4}-\d\d-\d\d') THEN try_cast(end_date AS DATE) END AS end_date)
    FROM silver_accounts
), kept AS (
    SELECT *, struct_pack(account_name, tier, country, address, credit_limit, opened_on) AS business
    FROM dated
    WHERE account_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY account_id, start_date
        ORDER BY end_date DESC NULLS FIRST,
            account_name NULLS FIRST, tier NULLS FIRST, country NULLS FIRST, address NULLS FIRST,
            credit_limit NULLS FIRST, opened_on NULLS FIRST) = 1
), folded AS (
    SELECT *, first_value(if(end_date < start_date, start_date, end_date))
        OVER (PARTITION BY account_id ORDER BY start_date DESC) AS final_end
    FROM kept
    QUALIFY business IS DISTINCT FROM lag(business) OVER (PARTITION BY account_id ORDER BY start_date)
), chained AS (
    SELECT account_id, account_name, tier, country, address, credit_limit, opened_on, start_date,
        coalesce(lead(start_date) OVER (PARTITION BY account_id ORDER BY start_date), final_end) AS end_date
    FROM folded
)
SELECT *, if(end_date IS NULL, 1, 0) AS iscurrent FROM chained
