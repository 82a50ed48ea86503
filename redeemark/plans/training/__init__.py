"""Train, validate and compare models. Ranker jobs use production training schedules; ``trials`` uses shorter ones."""
