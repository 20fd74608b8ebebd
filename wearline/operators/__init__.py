"""DataFrame transformations. None requires all rows of a machine or group to fit in a single task."""
