"""Domain jobs composed from the operators: panels, event flags, features, studies."""
