"""Transforms that split and merge readings and compute running aggregates per sensor."""
