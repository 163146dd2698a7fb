"""Spoken exam jobs: computing answer metrics, training the automatic grader and grading uploaded files."""
