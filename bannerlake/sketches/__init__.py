"""Bounded-size sketches that approximate queries that are expensive to compute exactly."""
