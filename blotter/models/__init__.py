"""Models trained on the data layers, with training and inference on Spark."""
