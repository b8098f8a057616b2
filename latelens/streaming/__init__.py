"""Structured Streaming versions of the master build and the delivery counts.

Raw files arriving in a landing folder are read as a stream with a declared
schema. Progress and state live in a checkpoint folder, so a stopped job
resumes where it left off: files already committed are not read again and
stateful counts are restored, never recounted.
"""
