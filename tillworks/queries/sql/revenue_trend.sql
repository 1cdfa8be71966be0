FROM trend
