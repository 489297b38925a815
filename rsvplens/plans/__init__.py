"""Jobs: each function reads the feed's tables from a folder and composes
operators into one result. They take `(spark, folder)` so a scheduler can run
any of them by name."""
