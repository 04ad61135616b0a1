"""Column expressions: lenient numbers, white space, tag lists, rating histograms."""
