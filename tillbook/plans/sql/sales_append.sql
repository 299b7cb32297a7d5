-- uses: staged_sales
SELECT (SELECT coalesce(max(transaction_id), 0) FROM sales_transactions) + row_number() OVER (ORDER BY staging_id)
           AS transaction_id,
       * EXCLUDE (fits)
FROM staged_sales
WHERE fits
