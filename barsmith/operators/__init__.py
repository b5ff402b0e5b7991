"""DataFrame -> DataFrame operators: series layout, smoothing, indicators, bars, datasets."""
