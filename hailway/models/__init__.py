"""Predictive models and statistical estimates over trips and weather."""
