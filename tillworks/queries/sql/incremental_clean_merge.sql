FROM merged
