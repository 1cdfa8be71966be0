SELECT sum(total_amount) AS total_revenue FROM clean
