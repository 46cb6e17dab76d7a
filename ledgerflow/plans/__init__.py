"""Jobs and reports: each public function of (spark, base) reads the tables under ``base``."""
