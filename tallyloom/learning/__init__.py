"""Machine learning models for recommendation, prediction, segmentation and topic modeling."""
