SELECT unique_cities FROM headline
