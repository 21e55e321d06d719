"""Structured Streaming jobs built from the table operators.

Every job takes a streaming DataFrame (a Kafka topic, a folder of files, a
replayed table), a checkpoint folder for Spark's own progress and, where it
keeps keyed state outside Spark's state store, a folder of versioned tables.
Restarting a job on the same folders resumes where it stopped.
"""
