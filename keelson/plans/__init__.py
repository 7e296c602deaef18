"""Ready-made jobs and reports: functions of ``(spark, root)`` over a folder of tables."""
