"""Supporting analyses for assessing a study's reliability and diagnosing poor results."""
