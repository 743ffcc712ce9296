"""Scaling groups behind load balancers: load, step and schedule policies, cooldowns, activities and health."""
