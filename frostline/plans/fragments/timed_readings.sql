SELECT * FROM ${complete_readings} WHERE ts BETWEEN 0 AND 4294967295
