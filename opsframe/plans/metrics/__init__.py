"""Published metric series: period statistics, percentiles, the metric catalog and a seasonal band model."""
