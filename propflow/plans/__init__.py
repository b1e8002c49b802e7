"""Whole jobs and reports. Each public function takes ``(spark, tables_dir)``, reads the
tables it needs from that folder and returns the result as a DataFrame."""
