"""Customer segmentation and segment stability over time."""
