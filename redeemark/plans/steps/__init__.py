"""Individual pipeline steps as standalone jobs, for inspecting a single rule or feature group in isolation.

They use the same operators as the full pipeline. Spark prunes any columns that a step does not need.
"""
