SELECT * EXCLUDE (position) FROM latest
