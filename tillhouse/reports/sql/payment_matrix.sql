SELECT region, sales_channel,
       coalesce(sum(calculated_total) FILTER (payment_method = 'Wallet'), 0) AS wallet,
       coalesce(sum(calculated_total) FILTER (payment_method = 'Credit Card'), 0) AS credit_card,
       coalesce(sum(calculated_total) FILTER (payment_method = 'Cash'), 0) AS cash,
       coalesce(sum(calculated_total) FILTER (payment_method = 'Bank Card'), 0) AS bank_card,
       coalesce(sum(calculated_total) FILTER (payment_method = 'Transfer'), 0) AS transfer,
       coalesce(sum(calculated_total), 0)
           - wallet - credit_card - cash - bank_card - transfer AS other,
       coalesce(sum(calculated_total), 0) AS total
FROM labelled_sales
GROUP BY region, ROLLUP (sales_channel)
