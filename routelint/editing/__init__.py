"""Editing workflow: jobs and their versions, review sessions, edits and validation areas."""
