SELECT total_revenue FROM headline
