-- Weekly attempts, deliveries and money per connection.
SELECT
    date_trunc('week', ts)::DATE AS week_start, country_code, gateway, operator_code,
    count(*) FILTER (tariff > 0) AS attempts,
    count(DISTINCT msisdn) FILTER (tariff > 0) AS phones,
    count(*) FILTER (tariff > 0 AND dnstatus = 'Delivered') AS delivered,
    sum(if(tariff > 0 AND dnstatus = 'Delivered', tariff, 0))::DECIMAL(22, 2) AS collected,
    sum(if(tariff < 0 AND dnstatus = 'Delivered', -tariff, 0))::DECIMAL(22, 2) AS refunded,
    delivered / nullif(attempts, 0) AS delivery_rate
FROM billing_transactions
WHERE ts IS NOT NULL AND tariff <> 0
GROUP BY week_start, country_code, gateway, operator_code
