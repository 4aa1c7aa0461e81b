"""Operators that turn raw text into training data for language models. The rest of Flagfall never imports them."""
