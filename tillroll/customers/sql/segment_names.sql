SELECT
    recency,
    frequency,
    monetary,
    concat(recency, frequency, monetary) AS rfm_score,
    CASE
        WHEN rfm_score = '444' THEN 'Best Customers'
        WHEN monetary = 4 THEN 'Big Spenders'
        WHEN frequency = 4 THEN 'Frequent Shoppers'
        WHEN recency = 4 THEN 'Recent Customers'
        WHEN rfm_score = '111' THEN 'Worst Customers'
        WHEN monetary = 1 THEN 'Small Spenders'
        WHEN frequency = 1 THEN 'Infrequent Shoppers'
        WHEN recency = 1 THEN 'Lost Customers'
        WHEN rfm_score = '222' THEN 'Bad Customers'
        ELSE 'Average Customers'
    END AS segment
FROM (SELECT n // 16 + 1 AS recency, n // 4 % 4 + 1 AS frequency, n % 4 + 1 AS monetary FROM range(64) codes(n))
