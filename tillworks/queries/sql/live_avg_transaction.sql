SELECT avg_transaction FROM headline
