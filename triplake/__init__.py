"""Trip-record lake on Spark: load monthly trip files, clean and enrich them,
profile their quality, and publish monthly, hourly, vendor, day-type and KPI
marts with reports on top."""
