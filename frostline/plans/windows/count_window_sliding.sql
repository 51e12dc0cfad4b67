SELECT * FROM ${sliding_count_windows}
