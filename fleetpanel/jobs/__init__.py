"""Job entry points that read from and publish to the given paths.

Each job returns its main result as stored. A rerun publishes a new version of its outputs,
and an interrupted run leaves the previous versions in place.
"""
