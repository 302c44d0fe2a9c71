"""Operators that turn raw text into training data for language models. Nothing else in Hailway depends on them."""
