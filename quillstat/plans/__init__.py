"""End-to-end jobs: each public function takes ``(spark, folder)`` and returns a DataFrame."""
