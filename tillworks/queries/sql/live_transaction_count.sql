SELECT total_transactions FROM headline
