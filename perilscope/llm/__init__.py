"""Operators that prepare text for training language models, each a distributed Spark job."""
