"""Jobs: functions of (spark, base_dir) that read the stored tables and run the operators."""
