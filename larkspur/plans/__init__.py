"""Query patterns shared by operators, designed so that a skewed group cannot overload a single task."""
