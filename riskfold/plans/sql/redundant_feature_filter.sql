WITH dataset AS {{prepare_median_dataset}}
SELECT * FROM {{_redundancy}}
