"""Reports over raw transactions, cleaned transactions and landed purchases."""
