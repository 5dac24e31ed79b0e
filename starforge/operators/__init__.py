"""DataFrame operators: keys, dimensions, facts, sketches and graph steps."""
