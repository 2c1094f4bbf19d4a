"""Jobs that take input and output locations and store their results."""
