"""Domain jobs: each public function of a plan module takes a Spark session
and the folder holding the raw tables, and returns the job's result as a
DataFrame."""
