"""Batch jobs that read input locations and publish tables under an output location."""
