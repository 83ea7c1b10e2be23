SELECT * FROM {count_profile}
