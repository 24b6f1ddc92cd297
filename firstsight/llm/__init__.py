"""Operators that prepare training data for language models. The log jobs do not depend on them."""
