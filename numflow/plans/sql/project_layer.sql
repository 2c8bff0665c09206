SELECT number FROM raw_numbers
