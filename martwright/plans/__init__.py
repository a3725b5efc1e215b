"""The retail warehouse assembled from operators, and the reports and jobs run on it."""
