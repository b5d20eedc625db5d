SELECT * FROM $window_counts WHERE window_end <= (SELECT max(timestamp) FROM $turbines) - INTERVAL 1 MINUTE
