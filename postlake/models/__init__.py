"""Image models: functions that map a column of image bytes to a column of predictions."""
