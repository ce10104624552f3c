"""Generic operators: group resolution, temporal joins, panel neighbours, column selection, summaries and exact quantiles, regression."""
